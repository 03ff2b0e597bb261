"""Make this package importable in the Python workers of every executor."""

from __future__ import annotations

import atexit
import os
import tempfile
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_given: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Hand the package to the executors once per application, as ``--py-files`` would.

    Functions are then pickled by name, so what a worker process has loaded, such as a
    tokenizer and the words it knows, lasts from one task to the next.
    """
    app = spark.sparkContext.applicationId
    if app in _given:
        return
    # Executors fetch the file when they start, so it stays until this process ends.
    folder = tempfile.TemporaryDirectory(prefix="pagemill-package-")
    atexit.register(folder.cleanup)
    path = os.path.join(folder.name, "pagemill_package.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for top, _, names in os.walk(PACKAGE):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(top, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(PACKAGE)))
    spark.sparkContext.addPyFile(path)
    _given.add(app)


def text_runs(texts: pa.Array, most_chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts of an Arrow column in runs of about ``most_chars``, so that what is made of
    them doesn't add up in a worker's memory."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1] or "")
        if size >= most_chars:
            yield run
            run, size = [], 0
    if run:
        yield run
