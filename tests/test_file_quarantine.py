"""Rejected lines of delivered files, counted per file and first reason."""

from panelcast.sources.report_files import checked_lines, rejected_by_file


def test_each_rejected_line_has_its_first_reason(spark):
    # invented files: one with every kind of bad line, one without a quantity column
    mixed = ["MES_ANO;UF;ANIMAL;QTD", "01/2020;MT;VACA;5", "01/2020;;VACA;5\r", "", "  ",
             "x;MT;VACA;5;9", "x;MT;none;5", "01/2020;MT;none;x", "01/2020;MT;VACA", "x;MT;VACA;1"]
    broken = ["MES_ANO;UF;ANIMAL", "01/2020;MT;VACA", " "]
    rows = [(name, i, line) for name, lines in (("a", mixed), ("b", broken))
            for i, line in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = sorted(tuple(r) for r in rejected_by_file(checked_lines(df)).collect())
    assert found == [("a", "bad_month", 2, 7, 2 / 7), ("a", "bad_quantity", 1, 7, 1 / 7),
                     ("a", "no_class", 1, 7, 1 / 7), ("a", "overlong", 1, 7, 1 / 7),
                     ("b", "missing_columns", 1, 1, 1.0)]
