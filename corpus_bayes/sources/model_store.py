"""Versions of one model in a shared folder, and which of them is in use.

A version is a folder that is written once and never changed. The one in use is named
by the last file in ``serving``: promoting a version puts a new file there in one
rename. A job that stops midway leaves the version before in use, and earlier
versions stay readable.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from corpus_bayes.operators.model import NaiveBayesModel


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(os.path.join(self.root, folder))
        found = self._fs.listStatus(path) if self._fs.exists(path) else []
        return sorted(f.getPath().getName() for f in found if not f.getPath().getName().startswith((".", "_")))

    def add(self, model: NaiveBayesModel) -> str:
        """Store a model as a new version and give its name; it is not in use yet."""
        version = uuid.uuid4().hex
        model.save(os.path.join(self.root, "versions", version))
        return version

    def load(self, version: str) -> NaiveBayesModel:
        return NaiveBayesModel.load(self.spark, os.path.join(self.root, "versions", version))

    def promote(self, version: str) -> None:
        """Use a stored version from now on, be it a new or an earlier one."""
        if not self._fs.exists(self._path(os.path.join(self.root, "versions", version, "params", "_SUCCESS"))):
            raise ValueError(f"model version {version} is not stored completely")
        name = f"{len(self._names('serving')):08d}-{version}"
        draft = self._path(os.path.join(self.root, "drafts", name))
        self._fs.create(draft, True).close()
        self._fs.mkdirs(self._path(os.path.join(self.root, "serving")))
        if not self._fs.rename(draft, self._path(os.path.join(self.root, "serving", name))):
            raise RuntimeError(f"model version {version} could not be put in use")

    def serving(self) -> str | None:
        """The version in use; None before the first promotion."""
        names = self._names("serving")
        return names[-1].partition("-")[2] if names else None

    def history(self) -> list[str]:
        """Every version that was put in use, oldest first."""
        return [name.partition("-")[2] for name in self._names("serving")]
