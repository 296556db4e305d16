"""Hand-sized inputs with known answers for parsing, features, splits and metrics."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.functions import text as tx
from panelcast.operators import clean as cl
from panelcast.operators import features as ft
from panelcast.operators import splits as sp
from panelcast.operators.aggregate import monthly_sum, profile_table
from panelcast.session import dataset_store
from panelcast.sources.report_files import read_report_csv, split_fields

# Invented report file with every kind of bad line, saved as Latin-1.
DIRTY_CSV = """MES_ANO;UF_PROCEDENCIA;CATEGORIA;QTD
01/2020;MT;Bovino Macho;100
01/2020;MT;Vaca;50
2/2020; mt ;NOVILHO;70
01/2020;PR;Frango;1000
01/2020;SC;Suíno;30
01/2020;SC;suína matriz;20
01/2020;SC;Equino;5
01/2020;GO;Vaca e Ave;9
13/2020;MT;Vaca;1
03/2020;MT;Vaca;x
03/2020;MT;Vaca;1;extra
03/2020;PR;Frango
04/2020;;Peru;4
"""


def test_dirty_csv_scan_and_clean(spark):
    folder = tempfile.mkdtemp(prefix="dirty-")
    with open(os.path.join(folder, "abates.csv"), "wb") as fh:
        fh.write(DIRTY_CSV.encode("latin-1"))
    raw = read_report_csv(spark, folder)
    assert raw.count() == 12
    rows = raw.select(F.col("mes_ano").alias("data"), F.col("uf_procedencia").alias("uf"),
                      F.col("categoria").alias("especie_original"),
                      F.col("qtd").alias("quantidade_cabecas"))
    clean = cl.clean_rows(rows)
    assert clean.count() == 7
    got = {(r["data"], r["uf"], r["especie_normalizada"]): r["quantidade_cabecas"]
           for r in monthly_sum(clean).collect()}
    assert got == {
        (dt.date(2020, 1, 1), "GO", "AVES"): 9.0,
        (dt.date(2020, 1, 1), "MT", "BOVINOS"): 150.0,
        (dt.date(2020, 1, 1), "PR", "AVES"): 1000.0,
        (dt.date(2020, 1, 1), "SC", "SUÍNOS"): 20.0,
        (dt.date(2020, 2, 1), "MT", "BOVINOS"): 70.0,
    }


def test_text_functions(spark):
    # dirty month, count, category and state texts invented for the test
    df = spark.createDataFrame(
        [("1/2020", " 1720 ", "Vaca e Ave", "\tgo "), ("13/2020", "3e3", "Suíno", ""),
         (" 05/2017", "NaN", "LEITAO", None), ("2021-03", "1,5", None, " sp "),
         ("12/2020", "-2.5", "x", "MT")],
        "m string, q string, c string, u string")
    rows = df.select(tx.parse_month("m").alias("d"), tx.coerce_numeric("q").alias("n"),
                     tx.classify("c", last_match=True).alias("last"),
                     tx.classify("c", last_match=False).alias("first"),
                     tx.normalize_key("u").alias("k")).collect()
    assert [r["d"] for r in rows] == [dt.date(2020, 1, 1), None, None, None, dt.date(2020, 12, 1)]
    assert [r["n"] for r in rows] == [1720.0, 3000.0, None, None, -2.5]
    assert [r["last"] for r in rows] == ["AVES", None, "SUÍNOS", None, None]
    assert [r["first"] for r in rows] == ["BOVINOS", None, "SUÍNOS", None, None]
    assert [r["k"] for r in rows] == ["GO", None, None, "SP", "MT"]


def test_field_splitting_keeps_empty_and_quoted_fields(spark):
    # an invented line with empty, quoted and doubled-quote fields
    df = spark.createDataFrame([(';;a;"x;""y""";',)], "l string")
    assert df.select(split_fields(F.col("l"), ";")).first()[0] == ["", "", "a", 'x;"y"', ""]


def test_long_quoted_fields(spark):
    """Made-up fields far longer than a regular expression's stack."""
    for sep in ";,":
        fields = ["a" + sep + "b" * 200_000, '"' * 20_000, "end"]
        line = sep.join('"' + f.replace('"', '""') + '"' for f in fields)
        df = spark.createDataFrame([(line,)], "l string")
        assert df.select(split_fields(F.col("l"), sep)).first()[0] == fields


def test_lines_with_and_without_quotes_split_alike(spark):
    # Made-up lines: a quoted last field must not change how the others are cut.
    for sep in (";", "|", "."):
        for fields in (["a", "b"], ["", "a", "", ""], ["", ""], [""], ["a b", "\\", "é"]):
            line = sep.join(fields)
            df = spark.createDataFrame([(line, f'{line}{sep}"x"')], "plain string, quoted string")
            row = df.select(split_fields(F.col("plain"), sep), split_fields(F.col("quoted"), sep)).first()
            assert row[0] == fields and row[1] == [*fields, "x"]


def test_store_follows_its_input(spark, scratch_dir):
    folder = f"{scratch_dir}/growing"
    spark.range(3).write.parquet(f"{folder}/t.parquet")
    before = dataset_store(spark, folder)
    assert dataset_store(spark, folder) == before
    spark.range(1).write.mode("append").parquet(f"{folder}/t.parquet")
    assert dataset_store(spark, folder) != before


def _ramp(spark, drop=None):
    rows = []
    for i in range(14):
        d = dt.date(2020 + (i // 12), i % 12 + 1, 1)
        if d != drop:
            rows.append(("MT", "BOVINOS", d, float(10 * (i + 1)), 1, 2))
    return spark.createDataFrame(rows, "uf string, especie_normalizada string, data date, "
                                       "quantidade_cabecas double, n_estabelecimentos_sif long, "
                                       "n_estab_fert_ativos long")


def test_ramp_features(spark):
    feats = ft.feature_table(_ramp(spark)).orderBy("data").collect()
    assert [r["data"] for r in feats] == [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    assert (feats[0]["lag_1"], feats[0]["lag_3"], feats[0]["lag_12"]) == (120.0, 100.0, 10.0)
    assert feats[0]["rolling_mean_3"] == pytest.approx(110.0)
    assert feats[0]["rolling_std_3"] == pytest.approx(10.0)
    nxt = ft.next_step_features(_ramp(spark)).first()
    assert nxt["data"] == dt.date(2021, 3, 1)
    assert (nxt["mlag_1"], nxt["mlag_3"], nxt["mlag_12"]) == (140.0, 120.0, 30.0)
    assert nxt["mean_3"] == pytest.approx(130.0)
    assert nxt["std_3"] == pytest.approx(10.0)
    assert nxt["mean_6"] == pytest.approx(115.0)


def test_row_and_calendar_lags_differ_on_gaps(spark):
    gap = _ramp(spark, drop=dt.date(2020, 12, 1))
    rows = gap.withColumns(ft.lag_columns()).where(F.col("data") == dt.date(2021, 1, 1)).first()
    assert rows["lag_1"] == 110.0
    cal = ft.calendar_lags(gap).where(F.col("data") == dt.date(2021, 1, 1)).first()
    assert cal["mlag_1"] == 10.0


def test_fraction_split_rules(spark):
    df = spark.createDataFrame([("MT", "AVES", dt.date(2020, m, 1)) for m in range(1, 12)],
                               "uf string, especie_normalizada string, data date")
    out = sp.split_by_fraction(df).collect()
    assert sum(r["tree_split"] == "train" for r in out) == 9
    assert sum(r["seq_split"] == "train" for r in out) == 8
    pos = sp.sort_panel(df).orderBy("position").collect()
    assert [r["position"] for r in pos] == list(range(1, 12))


def test_current_lines_merge_is_idempotent(spark):
    # invented landed lines: a revision, an exact repeat and a null key part
    rows = [(1, "01/2020", "MT", "VACA", "10", 7, None, dt.datetime(2020, 3, 1)),
            (2, "01/2020", "MT", "VACA", "12", 7, None, dt.datetime(2020, 4, 1)),
            (2, "01/2020", "MT", "VACA", "12", 7, None, dt.datetime(2020, 4, 1)),
            (3, "01/2020", None, "VACA", "5", None, None, dt.datetime(2020, 3, 1))]
    df = spark.createDataFrame(rows, "line_id long, mes_ano string, uf_procedencia string, "
                                     "categoria string, qtd string, sif_id long, overflow string, "
                                     "loaded_at timestamp")
    once = cl.current_report_lines(df)
    twice = cl.current_report_lines(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r["line_id"] for r in once.collect()) == [2, 3]


def test_approx_profile_is_close_to_exact(spark):
    from panelcast.plans.cleaning import approx_profile, profile_table

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    exact = {r["column_name"]: r for r in profile_table(spark, folder).collect()}
    approx = approx_profile(spark, folder).collect()
    for r in approx:
        e = exact[r["column_name"]]
        assert (r["rows"], r["non_null"]) == (e["rows"], e["non_null"])
        assert abs(r["approx_distinct"] - e["distinct_values"]) <= 0.05 * e["distinct_values"] + 1
    q = [r for r in approx if r["column_name"] == "qtd"][0]
    lines = spark.read.parquet(os.path.join(folder, "slaughter_rows.parquet"))
    vals = sorted(v[0] for v in lines.select(tx.coerce_numeric("qtd")).collect() if v[0] is not None)
    for p, got in ((0.5, q["p50"]), (0.99, q["p99"])):
        rank = sum(v <= got for v in vals)
        assert abs(rank - p * len(vals)) <= 0.01 * len(vals) + 1


def test_profile_counts_every_column_without_copying_rows(spark, capsys):
    df = spark.createDataFrame([(1, "a", None), (1, "A", None), (2, None, None)], "id long, `odd.name` string, none int")
    found = profile_table(df)
    assert sorted(map(tuple, found.collect())) == [
        (1, "id", "bigint", 3, 3, 2), (2, "odd.name", "string", 3, 2, 2), (3, "none", "int", 3, 0, 0)]
    assert {r["rows"] for r in profile_table(df.limit(0)).collect()} == {0}
    found.explain()
    assert "Expand" not in capsys.readouterr().out  # it holds each row once per column


def test_cleaning_prepares_each_category_text_once(spark, capsys):
    # invented report line
    lines = spark.createDataFrame(
        [(1, "1/2020", " mt\u00a0", "Vaca e Ave", "\u00a07.5 ", 3, dt.datetime(2020, 2, 1))],
        "line_id long, mes_ano string, uf_procedencia string, categoria string, qtd string, sif_id long, "
        "loaded_at timestamp")
    found = cl.drop_null_rows(lines)
    assert list(map(tuple, found.collect())) == [(1, dt.date(2020, 1, 1), "MT", "AVES", 7.5)]
    found.explain()
    assert capsys.readouterr().out.count("upper(categoria") == 1  # not once per search term


def test_accent_folding_is_optional(spark):
    # invented category texts
    df = spark.createDataFrame([("Suíno",), ("Leitão",), ("FRANGO",)], "c string")
    strict = [r[0] for r in df.select(tx.classify("c")).collect()]
    folded = [r[0] for r in df.select(tx.classify("c", fold=True)).collect()]
    assert strict == [None, None, "AVES"]
    assert folded == ["SUÍNOS", "SUÍNOS", "AVES"]


def test_stream_batch_clears_a_month_that_becomes_invalid(spark):
    from panelcast.streaming import monthly_totals as mt

    # invented landed lines: the revision of line 1 makes its month's only group invalid
    schema = ("line_id long, mes_ano string, uf_procedencia string, categoria string, "
              "qtd string, sif_id long, overflow string, loaded_at timestamp")
    first = spark.createDataFrame(
        [(1, "01/2020", "MT", "VACA", "10", 7, None, dt.datetime(2020, 3, 1)),
         (2, "02/2020", "MT", "VACA", "5", 7, None, dt.datetime(2020, 4, 1))], schema)
    revision = spark.createDataFrame(
        [(3, "01/2020", "MT", "VACA", "x", 7, None, dt.datetime(2020, 5, 1))], schema)
    store = tempfile.mkdtemp(prefix="stream-store-")
    mt.apply_batch(spark, first, store)
    assert sorted(r["data"] for r in mt.read_totals(spark, store).collect()) == \
        [dt.date(2020, 1, 1), dt.date(2020, 2, 1)]
    mt.apply_batch(spark, revision, store)
    mt.apply_batch(spark, revision, store)
    rows = mt.read_totals(spark, store).collect()
    assert [(r["data"], r["quantidade_cabecas"], r["lines"]) for r in rows] == \
        [(dt.date(2020, 2, 1), 5.0, 1)]


def test_stream_batch_lands_one_file_per_month_and_reads_its_own_months(spark, tmp_path):
    from panelcast.streaming import monthly_totals as mt

    # invented landed lines of two months, in eight partitions
    lines = spark.range(0, 80, 1, 8).selectExpr(
        "id line_id", "IF(id % 2 = 0, '01/2020', '02/2020') mes_ano", "'MT' uf_procedencia", "'VACA' categoria",
        "'1' qtd", "id sif_id", "string(null) overflow", "timestamp'2020-03-01' loaded_at")
    store = str(tmp_path)
    mt.apply_batch(spark, lines, store)
    assert len(list(tmp_path.glob("landed_lines/*/*.parquet"))) == 2
    mt.apply_batch(spark, lines.withColumn("mes_ano", F.lit("no month")), store)
    assert sorted((r["data"], r["lines"]) for r in mt.read_totals(spark, store).collect()) == \
        [(dt.date(2020, 1, 1), 40), (dt.date(2020, 2, 1), 40)]


def _planted_regressors(spark):
    # regressor readings generated from fixed formulas for the test
    rows, rid = [], 0
    for y in range(2005, 2025):
        for m in range(1, 13):
            d = dt.date(y, m, 1)
            for name, v in (("cambio_dolar", 2.5 + 0.15 * (y - 2005) + 0.05 * m),
                            ("ipca", 0.5 + 0.08 * (m % 6)),
                            ("preco_milho", 30 + 2.5 * (y - 2005) - 0.5 * m)):
                rid += 1
                rows.append((rid, name, "M", d, float(v), dt.datetime(y, m, 1)))
    return spark.createDataFrame(rows, "reading_id long, indicator string, frequency string, "
                                       "period date, value double, published_at timestamp")


def test_exogenous_orders(spark):
    from panelcast.operators import indicators as ind

    latest = ind.latest_indicator_values(_planted_regressors(spark))
    pivot = spark.createDataFrame([(y, 1.0, 2.0, 3.0) for y in (2005, 2006, 2007)],
                                  "ano int, bovinos double, suinos double, aves double")
    first = ind.exogenous_table(pivot, latest, join_first=True)
    assert first.count() == 13
    assert all(r["ipca"] == pytest.approx(0.58) for r in first.collect())
    assert ind.upsample_years(pivot, ["bovinos"], True, last_month=1).count() == 25
    default = ind.exogenous_table(pivot, latest)
    assert default.count() == 24


def test_indicator_direction_of_a_change_that_rounds_to_nothing(spark):
    """A rise of 0.03% and a fall of 0.03% keep their directions."""
    import datetime

    from panelcast.operators.kpis import dashboard_kpis

    months = [datetime.date(2024, m, 1) for m in (1, 2, 3)]
    actual = [(m, uf, "AVES", v) for uf, values in (("PR", (10000.0, 10003.0)), ("SC", (10000.0, 9997.0))) for m, v in zip(months, values)]
    master = spark.createDataFrame(actual, "data date, uf string, especie_normalizada string, quantidade_cabecas double")
    forecast = spark.createDataFrame([(months[2], uf, "AVES", 10000.0) for uf in ("PR", "SC")], "data date, uf string, especie_normalizada string, q50 double")
    found = {r.uf: r for r in dashboard_kpis(master, forecast).collect()}
    assert [(found[u].recent_change_pct, found[u].recent_direction, found[u].growth_direction) for u in ("PR", "SC")] == [
        (0.0, "up", "flat"), (0.0, "down", "flat")]
