"""Column expressions for text cleaning, splitting, URLs and dates.

All of these are built-in Spark expressions (Java regular expressions, array and date
functions), so they run inside whole-stage code generation.  Java's ``\\w`` is ASCII
only and ``.`` stops at line terminators (``\\n``, ``\\r``, U+0085, U+2028, U+2029),
which is exactly what the scrub rules need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail scrub passes, applied in this order: whole address plus one trailing
# non-space character, then "name@", then "@domain" plus one trailing character.
#
# A name is (\w+\.)*\w+ and a domain (\w+\.)+[A-Za-z]+\S, written so that long runs of
# words and dots neither backtrack nor recurse.  A name can only start where no longer one
# does: not behind "w" or "w.", unless the match before ended there.  A domain takes one
# more label as long as some later label can still end it.
_NAME = r"(?:\G|(?<=\G\.)|(?<!\w)(?<!\w\.))\w++(?:\.\w++)*+@"
_DOMAIN = r"(?:\w++\.(?=(?:[0-9_]\w*+\.)*+[A-Za-z]+\S))++[A-Za-z]+\S"
EMAIL_PATTERNS = (_NAME + _DOMAIN, _NAME, "@" + _DOMAIN)

# Bracketed asides, shortest match on one line: square, round, then lenticular.
BRACKET_PATTERNS = (
    r"\[.*?\]",
    r"\(.*?\)",
    r"【.*?】",
)

# Related-story tails: a marker followed by at least one character, to the line end.
TAIL_PATTERNS = (
    r"☞.+",
    r"▶.+",
)

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _chain(col: Column, patterns) -> Column:
    for p in patterns:
        col = F.regexp_replace(col, p, "")
    return col


def email_scrub(col: Column) -> Column:
    return _chain(col, EMAIL_PATTERNS)


def bracket_scrub(col: Column) -> Column:
    return _chain(col, BRACKET_PATTERNS)


def related_tail_scrub(col: Column) -> Column:
    return _chain(col, TAIL_PATTERNS)


def remove_captions(body: Column, captions: Column) -> Column:
    """Remove every literal occurrence of each caption, in caption order."""
    return F.aggregate(captions, body,
                       lambda b, c: F.when(c == "", b).otherwise(F.replace(b, c, F.lit(""))))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def split_sentences(body: Column) -> Column:
    """Drop line feeds, then cut at '. ', '? ' or '! '.

    Trailing empty pieces are dropped and other empty pieces stay; a text without a
    delimiter is one sentence, so '' gives [''] and '. ' gives [].
    """
    pieces = F.split(F.replace(body, F.lit("\n"), F.lit("")), r"[.?!] ", -1)
    return F.when(F.size(pieces) <= 1, pieces).otherwise(
        F.slice(pieces, F.lit(1), F.coalesce(F.array_max(F.filter(
            F.transform(pieces, lambda p, i: F.when(p != "", i + 1)),
            lambda x: x.isNotNull())), F.lit(0))))


def percent_encode(col: Column) -> Column:
    """UTF-8 percent-encoding that keeps letters, digits and '-._~' and writes a space
    as %20 (``url_encode`` writes '+', keeps '*' and escapes '~')."""
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


RFC822 = (r"^(?:[A-Za-z]{3}, ?)?(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2})"
          r" ([+-])(\d{2})(\d{2})$")


def parse_rfc822(text: Column) -> Column:
    """'Tue, 04 Oct 2016 19:07:42 +0900' -> UTC wall-clock TIMESTAMP_NTZ; NULL when the
    text has another shape or names an impossible date."""
    t = F.trim(text)
    g = [F.regexp_extract(t, RFC822, i) for i in range(10)]
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(g[2]))
    local = F.try_make_timestamp_ntz(g[3].try_cast("int"), month.try_cast("int"), g[1].try_cast("int"),
                                     g[4].try_cast("int"), g[5].try_cast("int"), g[6].try_cast("int"))
    sign = F.when(g[7] == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0),
                             sign * g[8].try_cast("int"), sign * g[9].try_cast("int"), F.lit(0))
    return F.when(t.rlike(RFC822) & (month > 0), local - offset)


def blog_date_millis(text: Column, utc_offset_hours: int = 9) -> Column:
    """Blog date text 'yyyy.m.d. hh:mm' -> epoch ms of local midnight, 0 if unreadable.

    The text is split on '.' with trailing empty pieces dropped and must give exactly
    four pieces whose first three are plain digits.  Out-of-range months and days
    roll over (2016.13.32 is 2017-02-01).
    """
    pieces = F.split(F.regexp_replace(text, r"\.+$", ""), r"\.", -1)
    y, m, d = (F.get(pieces, i) for i in range(3))
    digits = r"^[0-9]{1,9}$"
    ok = (text.isNotNull() & (F.size(pieces) == 4) & y.rlike(digits) & m.rlike(digits)
          & d.rlike(digits))
    yi, mi, di = y.try_cast("long"), m.try_cast("long"), d.try_cast("long")
    sane = F.coalesce(ok & yi.between(1, 9999) & (mi < 120000) & (di < 3_650_000), F.lit(False))
    first = F.make_date(F.when(sane, yi).cast("int"), F.lit(1), F.lit(1))
    day = F.date_add(F.add_months(first, F.when(sane, mi - 1).cast("int")), F.when(sane, di - 1).cast("int"))
    ms = (F.unix_date(day).cast("long") * 86_400 - utc_offset_hours * 3_600) * 1000
    return F.when(sane, F.coalesce(ms, F.lit(0))).otherwise(F.lit(0)).cast("long")


def route_kind(url: Column, news_marker: str, blog_marker: str) -> Column:
    """'news' when the URL holds the news marker, else 'blog' for the blog marker,
    else 'unsupported'."""
    return (F.when(url.contains(news_marker), F.lit("news"))
            .when(url.contains(blog_marker), F.lit("blog"))
            .otherwise(F.lit("unsupported")))
