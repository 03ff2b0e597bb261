"""pagemill: topic crawl mining on Spark.

The package turns captured search feeds and HTTP responses of a web portal into a
page table, builds a per-page term index with the project's own TF-IDF variant, and
trains term embeddings on news sentences.  Every operator is a DataFrame-to-DataFrame
function; site and language rules come from :mod:`pagemill.profiles`.
"""

from pagemill.profiles import LanguageProfile, SiteProfile, KOREAN, PORTAL

__all__ = ["LanguageProfile", "SiteProfile", "KOREAN", "PORTAL"]
