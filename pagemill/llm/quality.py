"""Quality rules for texts and for the hosts they come from.

A text fails if it has very few words or repeats itself.  A host whose texts fail far more
often than others do is not worth keeping as a whole.  Failure rates of small hosts are
shaky, so each is drawn towards the rate of all hosts by a beta prior that is fitted to
the hosts themselves (empirical Bayes).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.workers import share_package
from pagemill.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURE_NAMES = [m.split()[0] for m in MEASURES.split(", ")]
CONTINUATION = bytes(range(0x80, 0xC0))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols ``#*$%&|<>``, lines with a word that equal an
    earlier line, and words inside a window of five words that occurs twice or more.
    Words are runs without ASCII white space."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    letters = b"".join(words).translate(None, CONTINUATION)
    symbols = len(letters) - len(letters.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    if n < WINDOW + 1:
        return n, len(letters), symbols, len(lines) - len(set(lines)), 0
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + WINDOW - max(i, covered)
                covered = i + WINDOW
    return n, len(letters), symbols, len(lines) - len(set(lines)), repeated


def measures(text: Column) -> Column:
    """A struct of the five measures of each whole text; null and empty texts give zeros."""

    @F.arrow_udf(MEASURES)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = list(zip(*[measure(t.as_py()) for t in texts])) or [[]] * len(MEASURE_NAMES)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURE_NAMES)

    return compute(text.cast("string"))


def fails(n_words: Column, n_repeat_words: Column, least_words: int = 10, most_repeated: int = 20) -> Column:
    """True for texts of under ``least_words`` words or with over ``most_repeated`` percent
    of their words in repeated windows."""
    return (n_words < least_words) | (100 * n_repeat_words > most_repeated * n_words)


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength, in pseudo-texts, of the beta prior of the failure rates of
    ``hosts`` (``host_texts``, ``host_failures``).

    Both follow from the moments of the beta-binomial distribution (Kleinman, 1973): what
    rates of so few texts differ by chance is taken off before the rest counts as a
    difference between hosts.  Hosts weigh by their texts at first, and then by how much
    their texts tell if those of one host are as alike as the first fit says.  The strength
    is at least one and at most a million.
    """
    n, alike = F.col("host_texts"), 1.0
    rate = F.col("host_failures") / n
    mean = 0.0
    for weight in (lambda: n.cast("double"), lambda: n / (1 + alike * (n - 1))):
        w = weight()
        sums = hosts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in {
            "w": w, "ww": w * w, "wr": w * rate, "wrr": w * rate * rate, "chance": w / n, "chance_w": w * w / n}.items()]).first()
        if not sums.w:
            return 0.0, 1e6
        mean = sums.wr / sums.w
        spread, chance = sums.wrr - sums.w * mean ** 2, sums.chance - sums.chance_w / sums.w
        room = sums.w - sums.ww / sums.w - chance
        unit = mean * (1 - mean)
        alike = min(max((spread / unit - chance) / room, 0.0), 1.0) if unit > 0 and room > 1e-9 * sums.w else 0.0
    return mean, min(max(1 / alike - 1, 1.0), 1e6) if alike else 1e6


def host_verdicts(texts: DataFrame, host: str, failed: str, worst_rate: float = 0.5) -> DataFrame:
    """(``host``, ``host_texts``, ``host_failures``, ``host_rate``, ``host_kept``) for each
    host; rows without a host count as one host.

    ``host_rate`` is the mean of a host's posterior under the prior of :func:`fit_prior`; a
    host is kept up to ``worst_rate``.
    """
    hosts = materialize(texts.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_texts"), F.sum(F.col(failed).cast("long")).alias("host_failures")))
    mean, strength = fit_prior(hosts)
    posterior = (F.col("host_failures") + mean * strength) / (F.col("host_texts") + strength)
    return (hosts.withColumn("host_rate", posterior)
            .select("host", "host_texts", "host_failures", "host_rate", (F.col("host_rate") <= worst_rate).alias("host_kept")))


def judge(texts: DataFrame, host: str, failed: str, worst_rate: float = 0.5) -> DataFrame:
    """Add ``host_rate`` and ``kept``: the text passes and so does its host.  Repeated rows
    count as often as they stand in ``texts``."""
    verdicts = host_verdicts(texts, host, failed, worst_rate).select("host", "host_rate", "host_kept")
    verdicts = verdicts.select(F.col("host").alias("_host"), "host_rate", F.col("host_kept").alias("_host_kept"))
    return (texts.join(verdicts, F.col(host).eqNullSafe(F.col("_host")))
            .withColumn("kept", ~F.col(failed) & F.col("_host_kept")).drop("_host", "_host_kept"))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(``doc_id``, ``host``, the measures, ``base_failed``) of each row."""
    share_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                       measures(F.col(text_col)).alias("m"))
    return (rows.select("doc_id", "host", *[F.col(f"m.{m}").alias(m) for m in MEASURE_NAMES])
            .withColumn("base_failed", fails(F.col("n_words"), F.col("n_repeat_words"))))
