"""The two fact tables.

``berthing_fact`` builds ``atracacao_fato``: berthings whose file year lies in a range, with
parsed instants, the operation-start period, and the six durations of the times feed.

``cargo_fact`` builds ``carga_fato``: every cargo row with the period, port and state of its
berthing, one row per container item, with net weight and effective commodity. Neither side of
any join is de-duplicated: repeated rows repeat output rows, as in the feeds.

Both are single lazy plans over typed feeds, with no cache, so Catalyst pushes the year filter
and column pruning into the scans and AQE picks the join strategy from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions.packed import with_packed_text
from portlake.functions.parsing import format_instant
from portlake.functions.rules import effective_commodity, net_weight, operation_period
from portlake.operators.joins import left_join_null_spread, possible_matches
from portlake.schemas import (
    BERTHING_FACT_COLUMNS,
    CARGO,
    CARGO_FACT_COLUMNS,
    DURATIONS,
    INSTANTS,
    PERIOD_COLUMNS,
)

DEFAULT_FIRST_YEAR = 2021
DEFAULT_LAST_YEAR = 2023
# Cargo labels that the joins only carry: all text but what the rules look at.
CARGO_LABELS = frozenset(CARGO.landed_names()) - {"cd_mercadoria", "conteiner_estado"}


def filter_year_range(df: DataFrame, first: int = DEFAULT_FIRST_YEAR, last: int = DEFAULT_LAST_YEAR,
                      col: str = "ano") -> DataFrame:
    """Rows whose year lies in ``[first, last]``; a null year is dropped."""
    return df.where(F.col(col).between(first, last))


def join_berthing_times(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Attach the six durations (renamed ``tempo_*``) to each berthing; a left outer join."""
    durations = times.select(
        "id_atracacao", *[F.col(src).alias(dst) for src, dst in DURATIONS]
    )
    return left_join_null_spread(berthings, durations, "id_atracacao", spread=["arquivo", "data_atracacao"])


def project_berthing_fact(joined: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The 32 columns of ``atracacao_fato`` in published column order, then the columns in ``also``."""
    year, month = operation_period("data_inicio_operacao")
    derived = {
        "tipo_navegacao_atracao": F.col("tipo_navegacao_atracacao"),
        "ano_data_inicio_operacao": year,
        "mes_data_inicio_operacao": month,
    }
    return joined.select(*[derived.get(n, F.col(n)).alias(n) for n in (*BERTHING_FACT_COLUMNS, *also)])


def berthing_fact(
    berthings: DataFrame,
    times: DataFrame,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> DataFrame:
    """``atracacao_fato`` from typed berthings and typed times."""
    kept = filter_year_range(berthings, first_year, last_year)
    return project_berthing_fact(join_berthing_times(kept, times))


def with_text_instants(fact: DataFrame) -> DataFrame:
    """The berthing fact with its five instants as ``dd-MM-yyyy HH:mm:ss`` text."""
    return fact.select(
        *[format_instant(n).alias(n) if n in INSTANTS else F.col(n) for n in fact.columns]
    )


def berthing_periods(fact: DataFrame) -> DataFrame:
    """What the cargo fact takes from each berthing-fact row."""
    return fact.select("id_atracacao", *PERIOD_COLUMNS, "porto_atracacao", "sguf")


def join_cargo_berthing(cargo: DataFrame, fact: DataFrame) -> DataFrame:
    """Attach period, port and state of the matching berthing-fact rows; cargo is never dropped."""
    periods = berthing_periods(fact)
    return with_packed_text(
        cargo, CARGO_LABELS, lambda rows: left_join_null_spread(rows, periods, "id_atracacao", spread=["id_carga"]))


def join_cargo_items(cargo: DataFrame, items: DataFrame) -> DataFrame:
    """One row per container item with the same ``id_carga``; cargo without items kept once."""
    details = items.select("id_carga", "cd_mercadoria_conteinerizada", "vl_peso_carga_conteinerizada")
    spread = ["id_atracacao", "cd_mercadoria", "vl_peso_carga_bruta"]
    return with_packed_text(cargo, CARGO_LABELS, lambda rows: left_join_null_spread(rows, details, "id_carga", spread))


def project_cargo_fact(joined: DataFrame, legacy_names: bool = False) -> DataFrame:
    """The 32 columns of ``carga_fato`` in published column order; ``legacy_names`` calls ``destino`` ``berco``."""
    state = "conteiner_estado"
    derived = {
        "flag_container_tamanho": F.col("flag_conteiner_tamanho"),
        "percurso_transporte_via_interiores": F.col("percurso_transporte_vias_interiores"),
        "cd_mercadoria": effective_commodity(state, "cd_mercadoria_conteinerizada", "cd_mercadoria"),
        "peso_liquido_carga": net_weight(state, "vl_peso_carga_conteinerizada", "vl_peso_carga_bruta"),
    }
    cols = []
    for n in CARGO_FACT_COLUMNS:
        out = "berco" if (legacy_names and n == "destino") else n
        cols.append(derived.get(n, F.col(n)).alias(out))
    return joined.select(*cols)


def cargo_fact(
    cargo: DataFrame,
    fact: DataFrame,
    items: DataFrame,
    legacy_names: bool = False,
) -> DataFrame:
    """``carga_fato`` from typed cargo, the berthing fact and typed container items.

    A cargo row takes the period of its berthing, then gives one row per item. Both joins have an exchange on either side,
    so AQE can split a hot berthing and a hot cargo key. The cargo's labels pass both joins as one text.
    """
    joined = with_packed_text(
        cargo.drop("arquivo"), CARGO_LABELS, lambda rows: join_cargo_items(join_cargo_berthing(rows, fact), items))
    return project_cargo_fact(joined, legacy_names)


def whole_cargo_fact(cargo: DataFrame, fact: DataFrame, items: DataFrame, legacy_names: bool = False) -> DataFrame:
    """The rows of :func:`cargo_fact`, for jobs that want all columns of stored feeds.

    Most cargo has no items and much of it no berthing of the fact's years. Such rows are not moved for the join that would
    add nothing to them. The feeds are read several times for that, which costs less than moving whole rows.
    """
    with_items, others = possible_matches(cargo.drop("arquivo"), items.select("id_carga"))
    # Without repeats, the keys of the fact follow from the berthings alone.
    placed, alone = possible_matches(others, fact.select("id_atracacao").distinct())
    joined = with_packed_text(
        with_items, CARGO_LABELS, lambda rows: join_cargo_items(join_cargo_berthing(rows, fact), items))
    for part in (join_cargo_berthing(placed, fact), alone):
        joined = joined.unionByName(part, allowMissingColumns=True)
    return project_cargo_fact(joined, legacy_names)


def _berthing_fact_sql() -> str:
    from portlake.functions.parsing import INSTANT_RULE_SQL, NUMBER_RULE_SQL, rule_sql

    cols = []
    for n in BERTHING_FACT_COLUMNS:
        if n in INSTANTS:
            cols.append(f"{rule_sql(INSTANT_RULE_SQL, 'b.' + n)} AS {n}")
        elif n == "ano_data_inicio_operacao":
            cols.append(f"CAST(year({rule_sql(INSTANT_RULE_SQL, 'b.data_inicio_operacao')}) AS INTEGER) AS {n}")
        elif n == "mes_data_inicio_operacao":
            cols.append(f"CAST(month({rule_sql(INSTANT_RULE_SQL, 'b.data_inicio_operacao')}) AS INTEGER) AS {n}")
        elif n == "tipo_navegacao_atracao":
            cols.append(f"b.tipo_navegacao_atracacao AS {n}")
        elif n.startswith("tempo_"):
            src = dict((d, s) for s, d in DURATIONS)[n]
            cols.append(f"{rule_sql(NUMBER_RULE_SQL, 't.' + src)} AS {n}")
        else:
            cols.append(f"b.{n}")
    return (
        "SELECT " + ", ".join(cols) + " FROM atracacao b LEFT JOIN tempos_atracacao t "
        "ON b.id_atracacao = t.id_atracacao WHERE b.ano BETWEEN 2021 AND 2023"
    )


# The berthing fact over the landed tables, in SQL.
BERTHING_FACT_SQL = _berthing_fact_sql()


def _cargo_fact_sql(legacy_names: bool = False) -> str:
    from portlake.functions.parsing import KEY_RULE_SQL, NUMBER_RULE_SQL, rule_sql

    containerized = "(c.conteiner_estado IS NOT NULL AND c.conteiner_estado <> 'Vazio')"
    special = {
        "id_atracacao": "c.k",
        "cd_mercadoria": f"CASE WHEN {containerized} THEN i.cd_mercadoria_conteinerizada ELSE c.cd_mercadoria END",
        "flag_container_tamanho": "c.flag_conteiner_tamanho",
        "percurso_transporte_via_interiores": "c.percurso_transporte_vias_interiores",
        "teu": rule_sql(NUMBER_RULE_SQL, "c.teu"),
        "qt_carga": rule_sql(NUMBER_RULE_SQL, "c.qt_carga"),
        "vl_peso_carga_bruta": rule_sql(NUMBER_RULE_SQL, "c.vl_peso_carga_bruta"),
        "ano_data_inicio_operacao": "f.ano_data_inicio_operacao",
        "mes_data_inicio_operacao": "f.mes_data_inicio_operacao",
        "porto_atracacao": "f.porto_atracacao",
        "sguf": "f.sguf",
        "peso_liquido_carga": (
            f"CASE WHEN {containerized} THEN {rule_sql(NUMBER_RULE_SQL, 'i.vl_peso_carga_conteinerizada')} "
            f"ELSE {rule_sql(NUMBER_RULE_SQL, 'c.vl_peso_carga_bruta')} END"
        ),
    }
    cols = []
    for n in CARGO_FACT_COLUMNS:
        out = "berco" if (legacy_names and n == "destino") else n
        cols.append(f"{special.get(n, 'c.' + n)} AS {out}")
    return (
        f"WITH fact AS ({BERTHING_FACT_SQL}), "
        f"c AS (SELECT *, {rule_sql(KEY_RULE_SQL, 'id_atracacao')} AS k FROM carga) "
        "SELECT " + ", ".join(cols) + " FROM c "
        "LEFT JOIN fact f ON c.k = f.id_atracacao "
        "LEFT JOIN carga_conteinerizada i ON c.id_carga = i.id_carga"
    )


# The cargo fact over the landed tables, in SQL.
CARGO_FACT_SQL = _cargo_fact_sql()
CARGO_FACT_LEGACY_NAMES_SQL = _cargo_fact_sql(legacy_names=True)
