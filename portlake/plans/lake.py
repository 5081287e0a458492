"""Lake layout: where landed tables are read and where jobs store their outputs.

Landed feed tables live in one folder, one Parquet table per feed named after it
(``atracacao.parquet``, ``carga.parquet``, ...). Job outputs live under a lake root on shared
storage: by default a folder under the cluster's ``spark.checkpoint.dir``, keyed by the landed
folder so that reruns over the same input replace the same outputs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return path.rstrip("/")


def landed_table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Lake:
    """Zones of one lake: raw archives and files, processed facts, quarantine, stream state."""

    root: str

    def zone(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def raw_unzipped(self) -> str:
        return self.zone("raw", "unzipped")

    @property
    def berthing_fact(self) -> str:
        return self.zone("processed", "atracacao")

    @property
    def cargo_fact(self) -> str:
        return self.zone("processed", "carga")

    def quarantine(self, feed: str) -> str:
        return self.zone("quarantine", feed)

    def stream(self, name: str) -> str:
        return self.zone("streams", name)


def lake_for(spark: SparkSession, tables_dir: str, name: str = "lake") -> Lake:
    """The lake whose outputs belong to the landed tables in ``tables_dir``."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return Lake(f"{shared_dir(spark)}/portlake/{name}-{digest}")
