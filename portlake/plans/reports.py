"""The monthly locality report over the berthing fact.

Berthing count and mean wait-to-berth and berthed hours per locality, operation year and month.
Localities are exclusive buckets: the state of Ceará, the rest of the Nordeste region, and
``Brasil`` for everything else (null geography included), so ``Brasil`` is not a national total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.functions.rules import locality_bucket

REPORT_YEARS = (2021, 2023)
STATE_COLUMNS = ("uf", "sguf")


def exact_mean(c: str) -> Column:
    """Mean of the non-null values as a double: the exact decimal sum over their count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def filter_year_set(fact: DataFrame, years: Sequence[int] = REPORT_YEARS,
                    col: str = "ano_data_inicio_operacao") -> DataFrame:
    """Rows whose stored operation year is one of ``years``; a null year is dropped."""
    return fact.where(F.col(col).isin(list(years)))


def report_base(fact: DataFrame, years: Sequence[int] = REPORT_YEARS,
                state_cols: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """The report's rows before aggregation: id, operation start, two durations, locality, period."""
    return filter_year_set(fact, years).select(
        "id_atracacao",
        "data_inicio_operacao",
        "tempo_espera_atracacao",
        "tempo_atracado",
        locality_bucket(state_cols).alias("localidade"),
        F.col("ano_data_inicio_operacao").alias("ano"),
        F.col("mes_data_inicio_operacao").alias("mes"),
    )


def aggregate_report(base: DataFrame) -> DataFrame:
    """Count and the two means per locality and month; one partial plus final hash aggregate."""
    return base.groupBy("localidade", "ano", "mes").agg(
        F.count(F.lit(1)).alias("numero_atracacoes"),
        exact_mean("tempo_espera_atracacao").alias("tempo_espera_medio"),
        exact_mean("tempo_atracado").alias("tempo_atracado_medio"),
    )


def sort_by_period(report: DataFrame) -> DataFrame:
    """Year, month, then locality, ascending."""
    return report.orderBy("ano", "mes", "localidade")


def monthly_locality_report(fact: DataFrame, years: Sequence[int] = REPORT_YEARS,
                            state_cols: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """The monthly locality report, ordered by year, month and locality.

    ``state_cols=("uf",)`` gives the original test, where only ``uf = 'CE'`` marks Ceará.
    """
    return sort_by_period(aggregate_report(report_base(fact, years, state_cols)))


def _report_sql(state_test: str) -> str:
    from portlake.operators.facts import BERTHING_FACT_SQL

    return f"""
WITH fact AS ({BERTHING_FACT_SQL}),
base AS (
  SELECT tempo_espera_atracacao, tempo_atracado,
         CASE WHEN {state_test} THEN 'Ceará'
              WHEN regiao_geografica = 'Nordeste' THEN 'Nordeste'
              ELSE 'Brasil' END AS localidade,
         ano_data_inicio_operacao AS ano, mes_data_inicio_operacao AS mes
  FROM fact WHERE ano_data_inicio_operacao IN (2021, 2023)
)
SELECT localidade, ano, mes, count(*) AS numero_atracacoes,
       CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS tempo_espera_medio,
       CAST(sum(tempo_atracado) AS DOUBLE) / count(tempo_atracado) AS tempo_atracado_medio
FROM base GROUP BY localidade, ano, mes ORDER BY ano, mes, localidade
"""


# The monthly locality report over the landed tables, in SQL.
MONTHLY_LOCALITY_REPORT_SQL = _report_sql("(uf = 'CE' OR sguf = 'CE')")
MONTHLY_LOCALITY_REPORT_LITERAL_UF_SQL = _report_sql("uf = 'CE'")
