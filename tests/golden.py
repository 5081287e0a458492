"""Hand-written landed tables covering the join and null cases of the two facts and the report.

All values are made up for the tests. Columns not given are null.
"""

from __future__ import annotations

import pyarrow as pa

from portlake.schemas import BERTHING_TIMES, BERTHINGS, CARGO, CONTAINER_ITEMS, Feed


def _table(feed: Feed, rows: list[dict]) -> pa.Table:
    names = feed.landed_names()
    types = {c.name: (pa.int64() if c.kind == "key" else pa.int32() if c.kind == "year" else pa.string())
             for c in feed.columns}
    types["arquivo"] = pa.string()
    cols = {n: [r.get(n) for r in rows] for n in names}
    return pa.table({n: pa.array(cols[n], type=types[n]) for n in names})


def _b(i, ano, start, uf, sguf, region, port):
    return dict(id_atracacao=i, arquivo=f"{ano}Atracacao.txt", cdtup="BRXXX", ano=ano,
                data_inicio_operacao=start, uf=uf, sguf=sguf, regiao_geografica=region,
                porto_atracacao=port)


BERTHING_ROWS = [
    _b(1, 2021, "05/03/2021 10:00:00", "Ceará", "CE", "Nordeste", "Porto A"),
    _b(2, 2021, "25/03/2021 08:30:00", "Ceará", "CE", "Nordeste", "Porto A"),
    _b(3, 2021, "13/03/2021 23:59:59", "Pernambuco", "PE", "Nordeste", "Porto B"),
    _b(4, 2021, "01/03/2021 00:00:00", "São Paulo", "SP", "Sudeste", "Porto C"),
    _b(5, 2022, "15/06/2022 12:00:00", "São Paulo", "SP", "Sudeste", "Porto C"),
    _b(6, 2022, "31/12/2021 22:00:00", "Pará", "PA", "Norte", "Porto D"),
    _b(7, 2023, "02/01/2023 06:00:00", None, None, None, "Porto E"),
    _b(8, 2023, None, "Ceará", "CE", "Nordeste", "Porto A"),
    _b(9, 2023, "31/02/2023 00:00:00", "Ceará", "CE", "Nordeste", "Porto A"),
    _b(10, 2020, "10/10/2020 10:00:00", "Ceará", "CE", "Nordeste", "Porto A"),
    _b(11, 2021, "20/03/2021 09:00:00", "Ceará", "CE", "Nordeste", "Porto A"),
]


def _t(i, wait, berthed):
    return dict(id_atracacao=i, arquivo="2021TemposAtracacao.txt", t_espera_atracacao=wait, t_atracado=berthed)


TIMES_ROWS = [
    _t(1, "1,5", "10"), _t(2, "2,5", "20,5"), _t(3, "8", "30"), _t(4, "0", "12,25"),
    _t(5, "3", "9"), _t(6, "4", None), _t(8, "1", "1"), _t(9, "1", "1"), _t(10, "9", "9"),
    _t(99, "5", "5"),
]


def _c(i, berthing, state, code, gross):
    return dict(id_carga=i, id_atracacao=berthing, arquivo="2021Carga.txt", conteiner_estado=state,
                cd_mercadoria=code, vl_peso_carga_bruta=gross)


CARGO_ROWS = [
    _c(100, "1", None, "2601", "1000,5"),
    _c(101, "1", "Cheio", "CT40", "30"),
    _c(102, "3", "Vazio", "CT20", "2,2"),
    _c(103, "4", "Cheio", "CT20", "18"),
    _c(104, "10", None, "1005", "500"),
    _c(105, "x", None, "1201", "70"),
    _c(106, "8", None, "2710", "40"),
    _c(107, "5", "Vazio", "CT40", "4"),
    _c(108, "6", "vazio", "CT20", "3"),
]


def _i(i, code, weight):
    return dict(id_carga=i, arquivo="2021Carga_Conteinerizada.txt",
                cd_mercadoria_conteinerizada=code, vl_peso_carga_conteinerizada=weight)


ITEM_ROWS = [
    _i(101, "0901", "12,5"), _i(101, "0203", "13,5"), _i(107, "8609", "1"), _i(107, "8609", "1"),
    _i(999, "0901", "7"),
]


def golden_tables() -> dict[str, pa.Table]:
    return {
        "atracacao": _table(BERTHINGS, BERTHING_ROWS),
        "tempos_atracacao": _table(BERTHING_TIMES, TIMES_ROWS),
        "carga": _table(CARGO, CARGO_ROWS),
        "carga_conteinerizada": _table(CONTAINER_ITEMS, ITEM_ROWS),
    }
