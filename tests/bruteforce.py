"""Plain-Python versions of the crawl and extraction jobs, written straight from the
rules, to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

import pandas as pd

from pagemill.functions.charset import decode_bytes
from pagemill.functions.html import Document, within

NEWS, BLOG = "news.portal.example", "blog.portal.example"
TOPIC = "다이어트"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def kind(url):
    return "news" if NEWS in url else "blog" if BLOG in url else "unsupported"


def strip(s):
    return None if s is None else s.strip()


def latest(df, key, order=("fetched_at", "response_id")):
    return df.sort_values(list(order)).groupby(key, sort=False).tail(1).set_index(key)


def rfc822(text):
    if text is None:
        return None
    m = re.fullmatch(r"(?:[A-Za-z]{3}, ?)?(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})",
                     text.strip())
    if not m or m.group(2).lower() not in MONTHS:
        return None
    d, mon, y, hh, mi, ss, sign, oh, om = m.groups()
    try:
        local = dt.datetime(int(y), MONTHS.index(mon.lower()) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None
    off = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    return local - off


def feed_items(feeds):
    out = []
    ok = feeds[(feeds.status == 200) & feeds.xml.notna()]
    for r in ok.itertuples():
        try:
            doc = ET.fromstring(r.xml)
        except ET.ParseError:
            continue
        for i, it in enumerate(doc.findall("./channel/item")):
            link = it.find("link")
            text = strip(link.text) if link is not None and link.text is not None else None
            if not text:
                continue
            p = it.find("pubDate")
            pub = strip(p.text) if p is not None and p.text is not None else None
            out.append(dict(capture_id=r.capture_id, keyword=r.keyword.strip(), vertical=r.vertical,
                            item_no=i + 1, link=text, pub_date_text=pub, published=rfc822(pub),
                            fetched_at=r.fetched_at))
    return pd.DataFrame(out)


def candidates(feeds):
    ok = feeds[(feeds.status == 200) & feeds.xml.notna()].copy()
    ok["kw"] = ok.keyword.str.strip()
    chosen = set(ok.sort_values(["fetched_at", "capture_id"]).groupby(["kw", "vertical", "start"]).tail(1).capture_id)
    items = feed_items(feeds)
    return items[items.capture_id.isin(chosen)][["keyword", "vertical", "link", "published"]]


def resolve(cands, http):
    last = latest(http, "url")
    rows = []
    for r in cands.itertuples():
        if r.link not in last.index:
            rows.append((r.keyword, r.vertical, r.link, r.published, None, "not_captured"))
            continue
        loc = last.loc[r.link, "location"]
        if loc is None or loc == "" or (isinstance(loc, float)):
            rows.append((r.keyword, r.vertical, r.link, r.published, None, "no_location"))
        else:
            rows.append((r.keyword, r.vertical, r.link, r.published, loc, None))
    return pd.DataFrame(rows, columns=["keyword", "vertical", "link", "published", "url", "error"])


def dedup(resolved, pages):
    stored = set(pages.url)
    new = resolved[resolved.url.notna() & ~resolved.url.isin(stored)]
    new = new[new.url.map(kind) != "unsupported"]
    out = {}
    for r in new.itertuples():
        d = out.setdefault(r.url, dict(url=r.url, kind=kind(r.url), published=None, keywords=set(), hits=0))
        d["hits"] += 1
        d["keywords"].add(r.keyword)
        if r.published is not None and not pd.isna(r.published):
            d["published"] = r.published if d["published"] is None else min(d["published"], r.published)
    return out


def text_of(el):
    return el.text() if el is not None else None


def parse_capture(row):
    return Document(decode_bytes(row["content"], row["content_type"]) if row["content"] is not None else None)


def news(doc):
    t, b = doc.id("articleTitle"), doc.id("articleBodyContents")
    if t is None:
        return None, None, "no_title"
    if b is None:
        return None, None, "no_body"
    body = b.text()
    for c in [e.text() for e in within(b, doc.cls("end_photo_org"))]:
        if c:
            body = body.replace(c, "")
    for p in (r"(\w+\.)*\w+@(\w+\.)+[A-Za-z]+\S", r"(\w+\.)*\w+@", r"@(\w+\.)+[A-Za-z]+\S"):
        body = re.sub(p, "", body, flags=re.ASCII)
    for p in (r"\[.*?\]", r"\(.*?\)", r"【.*?】", r"☞.+", r"▶.+"):
        body = re.sub(p, "", body)
    return t.text(), body, None


def blog_fields(doc):
    t1 = doc.id("title_1")
    if t1 is not None:
        kids = t1.elements()
        if not t1.children:
            title, terr = text_of(doc.first_tag("title")) or "", None
        elif not kids:
            title, terr = None, "no_title"
        elif kids[0].text().strip():
            title, terr = kids[0].text(), None
        elif len(kids) > 1:
            title, terr = kids[1].text(), None
        else:
            title, terr = None, "no_title"
    else:
        se = doc.cls("se_textarea", "h3")
        title, terr = (se[0].text() if se else (text_of(doc.first_tag("title")) or "")), None
    pv, pl = doc.id("postViewArea"), doc.id("postListBody")
    el = pv if pv is not None else pl
    if el is None:
        body, berr = None, "no_body"
    elif len(el.text()) <= 5:
        body, berr = None, "short_body"
    else:
        body, berr = el.text(), None
    old = doc.cls("_postAddDate")
    new = doc.cls("se_publishDate")
    dtext = old[0].text() if old else (" ".join(e.text() for e in new) if new else None)
    return title, terr, body, berr, blog_date(dtext)


def blog_date(text):
    if text is None:
        return 0
    parts = re.sub(r"\.+$", "", text).split(".")
    if len(parts) != 4 or not all(re.fullmatch(r"[0-9]+", p) for p in parts[:3]):
        return 0
    y, m, d = (int(p) for p in parts[:3])
    if not 1 <= y <= 9999:
        return 0
    month0 = (y * 12 + m - 1)
    base = dt.date(month0 // 12, month0 % 12 + 1, 1) + dt.timedelta(days=d - 1)
    return int((dt.datetime(base.year, base.month, base.day) - dt.datetime(1970, 1, 1)).total_seconds() * 1000) - 9 * 3600 * 1000


def extract(http, urls):
    """{url: (kind, title, body, blog_date, error)} for URLs whose latest capture is 200."""
    last = latest(http, "url")
    ok200 = http[http.status == 200]
    last200 = latest(ok200, "url") if len(ok200) else last.iloc[0:0]
    out = {}
    for u in urls:
        if u not in last.index or last.loc[u, "status"] != 200:
            continue
        doc = parse_capture(last.loc[u])
        if kind(u) == "news":
            t, b, e = news(doc)
            out[u] = ("news", t, b, None, e)
            continue
        frame = doc.id("mainFrame")
        if frame is not None:
            furl = "https://blog.portal.example" + (frame.attrs.get("src") or "")
            if furl not in last200.index:
                out[u] = ("blog", None, None, None, "frame_not_captured")
                continue
            doc = parse_capture(last200.loc[furl])
        elif doc.id("postViewArea") is None and doc.id("postListBody") is None:
            out[u] = ("blog", None, None, None, "no_post")
            continue
        title, terr, body, berr, date = blog_fields(doc)
        err = terr or berr
        out[u] = ("blog", None if err else title, None if err else body, date, err)
    return out


def ingest(feeds, http, pages):
    res = resolve(candidates(feeds), http)
    cands = dedup(res, pages)
    ex = extract(http, list(cands))
    accepted = {}
    for u, (k, title, body, bdate, err) in ex.items():
        if err or TOPIC not in body or len(body) >= 50000:
            continue
        pub = cands[u]["published"]
        date = int((pub - dt.datetime(1970, 1, 1)).total_seconds() * 1000) if pub is not None else (bdate or 0)
        accepted[u] = (title, body, date)
    return res, cands, ex, accepted


def rejections(feeds, http, pages):
    res, cands, ex, accepted = ingest(feeds, http, pages)
    stored = set(pages.url)
    last = latest(http, "url")
    out = {}
    for r in res.itertuples():
        if r.error:
            out[r.link] = r.error
            continue
        u = r.url
        if kind(u) == "unsupported":
            out[u] = "unsupported_site"
        elif u in stored:
            continue
        elif u not in last.index:
            out[u] = "not_fetched"
        elif last.loc[u, "status"] in (302, 503):
            out[u] = "banned"
        elif last.loc[u, "status"] != 200:
            out[u] = "unknown_status"
        else:
            k, title, body, bdate, err = ex[u]
            if err:
                out[u] = err
            elif TOPIC not in body:
                out[u] = "off_topic"
            elif len(body) >= 50000:
                out[u] = "too_long"
    return out
