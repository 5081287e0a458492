import datetime as dt
from decimal import Decimal
from unittest import mock

import pytest

from portlake.functions import (
    effective_commodity,
    format_instant,
    is_containerized,
    locality_bucket,
    net_weight,
    parse_instant,
    parse_key,
    parse_number,
    url_file_name,
)
from portlake.plans.sinks import sink_jdbc

NUMBERS = [
    ("1,5", Decimal("1.5")), ("1.234,50", Decimal("1234.5")), ("1.5", None), ("n/a", None), ("", None),
    (None, None), ("-", None), ("#VALOR!", None), ("?", None), ("12,5", Decimal("12.5")), ("0", Decimal("0")),
    ("-0", Decimal("0")), ("-1", Decimal("-1")), ("12,1234567", None), ("12,1234560", Decimal("12.123456")),
    ("1234.567", None), ("1.234.567,1", Decimal("1234567.1")), ("9999999999999,1", None),
    ("999999999999,999999", Decimal("999999999999.999999")), ("0001,5", Decimal("1.5")), (",5", None),
    ("5,", None), ("1,2,3", None), (" 12,5", None), ("12,5 ", None), ("1.23,4", None),
]


def test_number_rule(spark):
    df = spark.createDataFrame([(v,) for v, _ in NUMBERS], "s string")
    got = [r.v for r in df.select(parse_number("s").alias("v")).collect()]
    assert got == [e for _, e in NUMBERS]


KEYS = [(" 123 ", 123), ("x", None), ("", None), ("N/D", None), ("123.0", None), (None, None), ("+5", 5),
        ("-7", -7), ("99999999999999999999", None), ("\t42\n", 42), ("1 2", None), ("0042", 42)]


def test_key_rule(spark):
    df = spark.createDataFrame([(v,) for v, _ in KEYS], "s string")
    assert [r.v for r in df.select(parse_key("s").alias("v")).collect()] == [e for _, e in KEYS]


INSTANTS = [
    ("05/03/2021 10:00:00", dt.datetime(2021, 3, 5, 10)), ("31/02/2021 00:00:00", None),
    ("30/02/2022 10:00:00", None), ("1/2/2021 00:00:00", None), ("01/02/2021", None), ("", None), (None, None),
    ("2022-02-11 10:00:00", None), (" 05/03/2021 10:00:00", None), ("05/03/2021 10:00:00 ", None),
    ("29/02/2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)), ("29/02/2023 10:00:00", None),
    ("31/12/2021 24:00:00", None), ("31/12/2021 23:60:00", None), ("31/12/2021 23:59:60", None),
    ("04/11/2018 00:30:00", dt.datetime(2018, 11, 4, 0, 30)),
]


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "UTC", "Asia/Kolkata"])
def test_instant_rule_is_zone_independent(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v,) for v, _ in INSTANTS], "s string")
        out = df.select(parse_instant("s").alias("t"))
        assert out.schema["t"].dataType.typeName() == "timestamp_ntz"
        assert [r.t for r in out.collect()] == [e for _, e in INSTANTS]
        text = [r.x for r in out.select(format_instant("t").alias("x")).collect()]
        assert text[0] == "05-03-2021 10:00:00" and text[-1] == "04-11-2018 00:30:00" and text[1] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_container_rules(spark):
    rows = [(None, "0901", Decimal("1"), "2601", Decimal("9")), ("Cheio", "0901", Decimal("1"), "CT", Decimal("9")),
            ("Vazio", "0901", Decimal("1"), "CT", Decimal("9")), ("vazio", None, None, "CT", Decimal("9")),
            (" Cheio", "0203", Decimal("2"), "CT", Decimal("9"))]
    df = spark.createDataFrame(rows, "st string, ic string, iw decimal(18,6), cc string, gw decimal(18,6)")
    got = [tuple(r) for r in df.select(
        is_containerized("st"), effective_commodity("st", "ic", "cc"), net_weight("st", "iw", "gw")).collect()]
    assert got == [(False, "2601", Decimal("9")), (True, "0901", Decimal("1")), (False, "CT", Decimal("9")),
                   (True, None, None), (True, "0203", Decimal("2"))]


def test_locality_bucket(spark):
    rows = [("Ceará", "CE", "Nordeste"), ("CE", None, None), ("Pernambuco", "PE", "Nordeste"), (None, None, None),
            ("ceará", "ce", "Nordeste"), ("São Paulo", "SP", "Sudeste"), (" CE", "CE ", "Norte")]
    df = spark.createDataFrame(rows, "uf string, sguf string, regiao_geografica string")
    both = [r[0] for r in df.select(locality_bucket()).collect()]
    literal = [r[0] for r in df.select(locality_bucket(("uf",))).collect()]
    assert both == ["Ceará", "Ceará", "Nordeste", "Brasil", "Nordeste", "Brasil", "Brasil"]
    assert literal == ["Nordeste", "Ceará", "Nordeste", "Brasil", "Nordeste", "Brasil", "Brasil"]


def test_url_file_name(spark):
    df = spark.createDataFrame([("https://example.com/d/2021.zip?v=2",)], "u string")
    assert df.select(url_file_name("u")).first()[0] == "2021.zip?v=2"


def test_jdbc_sink_options():
    df = mock.MagicMock()
    writer = df.write.mode.return_value
    writer.option.return_value = writer
    sink_jdbc(df, "jdbc:example://db", "atracacao_fato", {"user": "u"}, mode="overwrite", num_partitions=4)
    df.write.mode.assert_called_once_with("overwrite")
    options = dict(c.args for c in writer.option.call_args_list)
    assert options == {"batchsize": 10_000, "numPartitions": 4, "truncate": "true"}
    writer.jdbc.assert_called_once_with("jdbc:example://db", "atracacao_fato", properties={"user": "u"})


def test_plans_stay_in_the_jvm(spark, data_root):
    import os

    from portlake.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    for df in (jobs.build_berthing_fact(spark, folder), jobs.build_cargo_fact(spark, folder),
               jobs.monthly_locality_report(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InMemoryTableScan" not in plan
    report = jobs.monthly_locality_report(spark, folder)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ano), GreaterThanOrEqual(ano,2021), LessThanOrEqual(ano,2023)]" in plan


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _subtree_has(node, predicate) -> bool:
    return predicate(node) or any(_subtree_has(c, predicate) for c in _children(node))


def _count(node, predicate) -> int:
    return int(predicate(node)) + sum(_count(c, predicate) for c in _children(node))
