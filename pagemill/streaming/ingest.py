"""Continuous ingest that parses only what a micro-batch touches.

What has arrived is kept in small keyed tables: the hits of each search request's latest
feed, and the pages that were rejected with their reason.  A batch looks through the keys of
all captures, but it reads the content of a page only if its candidate is new or the page or
its frame was captured again, and only from the batches that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.operators import crawl as CR
from pagemill.plans import ingest as IN
from pagemill.schemas import HTTP_CAPTURES, PAGE
from pagemill.sources.changes import ChangeTable
from pagemill.sources.snapshots import AppendTable, SnapshotTable, path_exists
from pagemill.streaming.sinks import KeyedSink, before

REQUEST = ["keyword", "vertical", "start"]

REQUESTS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("capture_id", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("link", T.StringType()),
        T.StructField("published", T.TimestampNTZType()),
    ]))),
])

REJECTED_PAGES = T.StructType([T.StructField(c, T.StringType()) for c in ("url", "frame_url", "stage", "reason")])

REJECTIONS = T.StructType([T.StructField(c, T.StringType()) for c in ("stage", "item", "reason")])

LANDED = T.StructType([*HTTP_CAPTURES.fields, T.StructField("batch", T.LongType())])


def latest_feeds(feeds: DataFrame) -> DataFrame:
    """The latest successful feed of every search request with all its hits."""
    hits = (CR.feed_date_parse(CR.search_feed_items(feeds)).groupBy("capture_id")
            .agg(F.collect_list(F.struct("link", "published")).alias("hits")))
    return CR.feed_capture_latest(feeds).join(hits, "capture_id", "left").select(REQUESTS.fieldNames())


def keep_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    return CR.latest_per(current.unionByName(batch), REQUEST, ["fetched_at", "capture_id"])


@dataclass
class TouchedIngest(IN.Ingest):
    """The ingest of everything that has arrived, parsing only what ``batch`` touches.

    ``feeds`` holds hits instead of feeds, ``http`` also has the number of the ``batch`` that
    brought a capture, and ``rejected`` the pages rejected before."""

    rejected: DataFrame | None = None
    batch: int = 0

    def candidates(self) -> DataFrame:
        return self.feeds

    def to_extract(self) -> DataFrame:
        return self._once("to_extract", self._touched)

    def _touched(self) -> DataFrame:
        found = self.dedup()
        latest = CR.latest_captures(self.http.join(found, "url", "left_semi"), ["status"])
        fetched = latest.where(F.col("status") == self.site.ok_status)
        arrived = self.http.where(F.col("batch") == self.batch).select("url").distinct()
        settled = (self.rejected.join(arrived, "url", "left_anti")
                   .join(arrived.select(F.col("url").alias("frame_url")), "frame_url", "left_anti"))
        return found.select("url", "kind").join(fetched, "url", "left_semi").join(settled, "url", "left_anti")

    def captures_of(self, urls: DataFrame) -> DataFrame:
        held = self.http.join(urls.select("url"), "url", "left_semi").select("batch").distinct()
        return self.http.where(F.col("batch").isin([r.batch for r in held.collect()]))


@dataclass
class ReportedIngest(TouchedIngest):
    """The same ingest after its last batch, to report the pages rejected in any batch."""

    def rejected_pages(self) -> DataFrame:
        return self.rejected.join(self.dedup(), "url", "left_semi")


class ArrivingIngest:
    """Takes micro-batches of captures and appends the pages that they complete.

    ``run`` holds all state.  Feed and page captures come in one stream, so batches never run
    side by side.  A replayed batch finds the pages that it has appended in the table and
    writes the rest of its state again."""

    def __init__(self, spark: SparkSession, run: str, pages: DataFrame):
        self.spark, self.run = spark, run
        self.table = AppendTable(spark, pages, run + "/appended", PAGE)
        self.requests = KeyedSink(spark, run + "/requests", REQUESTS, REQUEST, combine=keep_latest)
        self.rejected = ChangeTable(spark, run + "/rejected_pages", REJECTED_PAGES, ["url"])

    def captures(self) -> DataFrame:
        if not path_exists(self.spark, self.run + "/http"):
            return self.spark.createDataFrame([], LANDED)
        return self.spark.read.schema(LANDED).parquet(self.run + "/http")

    def arrived(self, kind: type[TouchedIngest], rejected: DataFrame, batch: int = 0) -> TouchedIngest:
        hits = self.requests.read().select("keyword", "vertical", F.inline("hits"))
        return kind(hits, self.captures(), self.table.read(), reuse=True, rejected=rejected, batch=batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pagemill.jobs import run_ingest
        version = batch_id + 1
        if self.rejected.has_version(version):
            return
        landed = f"{self.run}/http/batch={batch_id}"
        if not path_exists(self.spark, landed + "/_SUCCESS"):
            batch.where("http is not null").select("http.*").write.mode("overwrite").parquet(landed)
        self.requests(latest_feeds(batch.where("feed is not null").select("feed.*")), batch_id)
        ingest = self.arrived(TouchedIngest, before(self.rejected, version), batch_id)
        try:
            run_ingest(self.spark, ingest, self.table)
        except IN.NoNewPages:
            pass  # a batch without new pages can still change why others were rejected
        self.rejected.write(version, ingest.rejected_pages(), replaced=ingest.to_extract())

    def store_rejections(self) -> DataFrame:
        """Write why each candidate has not become a page, as a new snapshot."""
        report = SnapshotTable(self.spark, self.run + "/rejections", REJECTIONS)
        found = self.arrived(ReportedIngest, self.rejected.read()).rejected_by_stage()
        return report.read(report.commit(found))
