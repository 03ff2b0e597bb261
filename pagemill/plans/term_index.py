"""Term index refresh: recompute the whole corpus's term weights and merge them into
the stored term table as a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import terms as TM
from pagemill.operators import weights as WT
from pagemill.profiles import KOREAN, LanguageProfile
from pagemill.schemas import DOCWORD
from pagemill.sources.snapshots import SnapshotTable


class TermTable:
    """The term table: a stored base table until the first refresh, then the latest
    snapshot under ``folder``."""

    def __init__(self, spark: SparkSession, base: DataFrame, folder: str):
        self.base = base
        self.snapshots = SnapshotTable(spark, folder, DOCWORD)

    def read(self) -> DataFrame:
        if self.snapshots.current_version() is None:
            return self.base
        return self.snapshots.read()

    def merge(self, incoming: DataFrame, updated=("tf", "tfidf")) -> DataFrame:
        """Upsert ``incoming`` term weights and commit the result as a new version.

        Stored rows are never deleted; matches keep their id and the columns not in
        ``updated``.  Re-running with the same input writes an identical table.
        """
        stored = self.read()
        merged = WT.upsert_terms(stored, incoming, WT.next_id(stored), updated)
        version = self.snapshots.commit(merged)
        return self.snapshots.read(version)


def corpus_weights(pages: DataFrame, tagged: DataFrame, lang: LanguageProfile = KOREAN) -> DataFrame:
    """Term weights over the stored pages that have a tagging, each with its latest
    tagging."""
    latest = TM.latest_tagging(tagged).join(
        pages.select(F.col("id").alias("pageid")).distinct(), "pageid", "left_semi")
    return WT.term_weights(latest, lang)
