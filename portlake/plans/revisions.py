"""How the monthly locality report changed from one yearly file to the next.

A call's state changes only with a file that names it, and lasts until the next such file. Each state is counted once with the
files it spans; only those counts, a few for each locality and month, are then spread over the editions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions.parsing import INSTANT_RULE_SQL, NUMBER_RULE_SQL, parse_instant, parse_number, rule_sql
from portlake.functions.rules import locality_bucket, operation_period
from portlake.plans.merging import KEY, newest
from portlake.plans.reports import REPORT_YEARS
from portlake.schemas import BERTHING_TIMES, BERTHINGS

HOURS = {"tempo_espera_medio": "t_espera_atracacao", "tempo_atracado_medio": "t_atracado"}


def _with_file_year(rows: DataFrame) -> DataFrame:
    """Rows whose file name begins with a year, and that year."""
    return rows.withColumn("since", F.regexp_extract("arquivo", r"^\d{4}", 0).try_cast("int")).where("since is not null")


def locality_report_revisions(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """The locality report as of each yearly berthing file, from raw rows of both feeds.

    An edition knows the files up to its year, and takes each call in its newest version there. ``change`` is the count less that
    of the edition before, null where that has no such row.
    """
    berthings, times = _with_file_year(berthings), _with_file_year(times)
    # At most one edition for each calendar year.
    editions = sorted(row.since for row in berthings.select("since").distinct().collect())
    year, month = operation_period(parse_instant("data_inicio_operacao"))
    call = F.struct(locality_bucket().alias("localidade"), year.alias("ano"), month.alias("mes"))
    hours = F.struct(*(parse_number(c).alias(c) for c in HOURS.values()))
    calls = newest(berthings, BERTHINGS, parse_instant("data_desatracacao"), by=["since"]).select(KEY, "since", call.alias("call"))
    durations = newest(times, BERTHING_TIMES, by=["since"]).select(KEY, "since", hours.alias("hours"))

    by_file = Window.partitionBy(KEY).orderBy("since")
    files = calls.unionByName(durations, allowMissingColumns=True).groupBy(KEY, "since").agg(F.max("call").alias("call"), F.max("hours").alias("hours"))
    states = files.select(
        "since", F.lead("since", 1, 10_000).over(by_file).alias("until"),
        *(F.last(c, ignorenulls=True).over(by_file).alias(c) for c in ("call", "hours")))
    counted = states.where(F.col("call.ano").isin(list(REPORT_YEARS))).groupBy("call", "since", "until").agg(
        F.count("*").alias("n"), *(f(f"hours.{c}").alias(f"{f.__name__}_{c}") for c in HOURS.values() for f in (F.sum, F.count)))

    known = F.posexplode(F.array(*map(F.lit, editions)).cast("array<int>")).alias("number", "edition")
    spread = counted.select("*", known).where("edition >= since and edition < until")

    def mean(c: str) -> Column:
        return F.try_divide(F.sum(f"sum_{c}").cast("double"), F.sum(f"count_{c}").cast("double"))

    report = spread.groupBy("number", "edition", "call").agg(F.sum("n").alias("numero_atracacoes"), *(mean(c).alias(name) for name, c in HOURS.items()))
    before = Window.partitionBy("call").orderBy("number").rangeBetween(-1, -1)
    return report.select("edition", "call.*", "numero_atracacoes", *HOURS, (F.col("numero_atracacoes") - F.max("numero_atracacoes").over(before)).alias("change"))


def _newest_sql(feed, first: str = "") -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in feed.landed_names())
    return f"""SELECT edition, f.* FROM {feed.name} f JOIN e ON TRY_CAST(regexp_extract(arquivo, '^[0-9]{{4}}') AS INTEGER) <= edition
  QUALIFY row_number() OVER (PARTITION BY edition, {KEY} ORDER BY arquivo DESC, {first} {order}) = 1"""


_LEFT = rule_sql(INSTANT_RULE_SQL, "data_desatracacao") + " DESC NULLS LAST,"
_START = rule_sql(INSTANT_RULE_SQL, "data_inicio_operacao")
_WAIT, _BERTHED = (rule_sql(NUMBER_RULE_SQL, c) for c in HOURS.values())

# The same, with the newest rows chosen anew for every edition.
LOCALITY_REPORT_REVISIONS_SQL = f"""
WITH e AS (SELECT DISTINCT TRY_CAST(regexp_extract(arquivo, '^[0-9]{{4}}') AS INTEGER) AS edition FROM atracacao),
b AS ({_newest_sql(BERTHINGS, _LEFT)}),
t AS ({_newest_sql(BERTHING_TIMES)}),
r AS (
  SELECT b.edition, CASE WHEN uf = 'CE' OR sguf = 'CE' THEN 'Ceará' WHEN regiao_geografica = 'Nordeste' THEN 'Nordeste' ELSE 'Brasil' END AS localidade,
         CAST(year({_START}) AS INTEGER) AS ano, CAST(month({_START}) AS INTEGER) AS mes, {_WAIT} AS wait, {_BERTHED} AS berthed
  FROM b LEFT JOIN t ON b.edition = t.edition AND b.{KEY} = t.{KEY}),
m AS (
  SELECT edition, localidade, ano, mes, count(*) AS n, CAST(sum(wait) AS DOUBLE) / count(wait) AS wait, CAST(sum(berthed) AS DOUBLE) / count(berthed) AS berthed
  FROM r WHERE ano IN (2021, 2023) GROUP BY ALL)
SELECT m.edition, localidade, ano, mes, m.n, m.wait, m.berthed, m.n - p.n AS change
FROM m LEFT JOIN (SELECT edition, localidade, ano, mes, n FROM m) p USING (localidade, ano, mes)
WHERE p.edition = (SELECT max(edition) FROM e WHERE edition < m.edition)
UNION ALL
SELECT m.*, NULL FROM m WHERE NOT EXISTS (
  SELECT 1 FROM m p WHERE (p.localidade, p.ano, p.mes) = (m.localidade, m.ano, m.mes) AND p.edition = (SELECT max(edition) FROM e WHERE edition < m.edition))
"""
