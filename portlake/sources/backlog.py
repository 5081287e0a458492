"""Which linked archives are still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions.parsing import url_file_name
from portlake.sources.archives import file_name, opened_archives


def archive_download_backlog(links: DataFrame, listing: DataFrame) -> DataFrame:
    """For each archive that ``links`` (href) name: links, landed_copies and last_landed.

    A landed copy has the archive's name, in any case, and opens as a ZIP. Only files with a linked name are opened.
    """
    named = links.select(url_file_name(F.regexp_replace("href", r"(?s)[?#].*", "")).alias("archive"))
    wanted = named.groupBy("archive").agg(F.count("*").alias("links")).withColumn("name", F.lower("archive"))
    landed = listing.withColumn("name", F.lower(file_name())).join(wanted.select("name").distinct(), "name", "left_semi")
    copies = opened_archives(landed).groupBy("name").agg(F.count("*").alias("landed_copies"), F.max("modification_time").alias("last_landed"))
    return wanted.join(copies, "name", "left").select(
        "archive", "links", F.coalesce("landed_copies", F.lit(0)).alias("landed_copies"), F.col("last_landed").cast("timestamp_ntz").alias("last_landed"))
