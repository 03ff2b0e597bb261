"""Site and language profiles.

A site profile holds everything that is specific to the crawled portal: URL markers,
the search endpoint, CSS-like selectors of its article and blog pages, the base URL of
blog frames and the local time zone.  A language profile holds the part-of-speech tags
and word lists that term extraction needs.  Operators take a profile argument so the
same jobs run against another portal or language.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SiteProfile:
    # URL substrings that route an article URL to its parser.
    news_marker: str = "news.portal.example"
    blog_marker: str = "blog.portal.example"
    # Search-hit links point at this redirector; its hops are not pages.
    redirector_prefix: str = "https://link.portal.example/"
    # Search API: endpoint + vertical + ".xml?query=" + keyword + paging.
    search_endpoint: str = "https://openapi.portal.example/v1/search/"
    verticals: tuple[str, ...] = ("news", "blog")
    result_pages: int = 10
    page_size: int = 100
    # Blog frames carry a relative src that is resolved against this base.
    blog_base_url: str = "https://blog.portal.example"
    # Offset of the portal's local clock, used for blog dates and months.
    utc_offset_hours: int = 9
    # HTTP status classes.
    ok_status: int = 200
    banned_statuses: tuple[int, ...] = (302, 503)
    # News article selectors (element ids and classes).
    news_title_id: str = "articleTitle"
    news_body_id: str = "articleBodyContents"
    caption_class: str = "end_photo_org"
    # Blog selectors.
    frame_id: str = "mainFrame"
    post_view_id: str = "postViewArea"
    post_list_id: str = "postListBody"
    old_title_id: str = "title_1"
    new_title_tag: str = "h3"
    new_title_class: str = "se_textarea"
    old_date_class: str = "_postAddDate"
    new_date_class: str = "se_publishDate"
    # A blog body must be longer than this many characters.
    min_blog_body: int = 5


# Korean particles and endings that blank a whole term when they occur anywhere in it.
KOREAN_PARTICLES: tuple[str, ...] = (
    "었", "께서", "에서", "에게", "보다", "라고", "이여", "이시여", "마따나", "이며",
    "부터", "로부터", "으로부터", "야말로", "이라며", "라며", "라서", "로서", "로써", "에다",
    "까지", "마저", "조차", "따라", "토록", "커녕", "든지", "이든지", "나마", "이나마",
    "았",
)

# Units that make a number token a time expression: year, month, day, hour, minute, second.
KOREAN_TIME_UNITS: tuple[str, ...] = ("년", "월", "일", "시", "분", "초")


@dataclass(frozen=True)
class LanguageProfile:
    noun_tags: tuple[str, ...] = ("Noun", "ProperNoun")
    number_tag: str = "Number"
    punctuation_tag: str = "Punctuation"
    particle_tag: str = "Josa"
    verb_tag: str = "Verb"
    # What the stem of a verb ends with, and endings that verbs take beside the lexicon's.
    verb_end: str = "다"
    verb_endings: tuple[str, ...] = ("해요", "어요", "아요", "아서", "지")
    time_units: tuple[str, ...] = KOREAN_TIME_UNITS
    particles: tuple[str, ...] = KOREAN_PARTICLES
    # Phrases of exactly this many characters, without space or comma, are proper nouns.
    phrase_length: int = 3
    # A sentence ends after one of these punctuation tokens when a space follows.
    sentence_marks: tuple[str, ...] = (".", "?", "!")
    # Topic filter of the ingest.
    topic: str = "다이어트"
    max_body_length: int = 50_000
    # Minimum characters of a training sentence and minimum terms per sentence.
    min_sentence_chars: int = 5
    min_sentence_terms: int = 2


@dataclass(frozen=True)
class EmbeddingSettings:
    vector_size: int = 200
    max_iter: int = 30
    window_size: int = 5
    min_count: int = 40
    step_size: float = 0.025
    seed: int = 42
    # None: one training partition per task slot of the session.
    num_partitions: int | None = None
    max_sentence_length: int = 1000
    extra: dict = field(default_factory=dict)


PORTAL = SiteProfile()
KOREAN = LanguageProfile()
EMBEDDING = EmbeddingSettings()
