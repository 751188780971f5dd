"""Parsing export lines: odd lines, reasons and the resend audit."""

from tillroll.sources import exports

HEADER = exports.HEADER

# Made-up export lines for the test, one defect each.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "1,2023-04-09,00:10:47,5,Female,75,Clothing,4,1.5,32.72,40\r"),
    ("a.csv", 3, "   "),
    ("a.csv", 4, "2,2023-04-09,00:10:47,5,Female,75,Clothing,4,1.5,32.72"),
    ("a.csv", 5, ",2023-04-09,00:10:47,5,Female,75,Clothing,4,1.5,32.72,40"),
    ("a.csv", 6, "3,2023-02-30,00:10:47,5,Female,75,Clothing,4,1.5,32.72,40"),
    ("a.csv", 7, "4,2023-04-09,24:10:00,5,Female,75,Clothing,4,1.5,32.72,40"),
    ("a.csv", 8, "5,2023-04-09,9:05:00,5,Female,75,Clothing,4,1.5,32.72,40"),
    ("a.csv", 9, "6,2023-04-09,00:10:47,5,Prefer not to say,75,Clothing,4,1.5,32.72,40"),
    ("a.csv", 10, "7,2023-04-09,00:10:47,5,Male,75,Clothing,x,1.5,32.72,40"),
    ("a.csv", 11, "8,2023-04-09,00:10:47,5,Male,75,Clothing,4,NaN,32.72,40"),
    ("a.csv", 12, " 9 ,2023-04-09,00:10:47,5,Male,,beauty,4,1,,40"),
    ("a.csv", 13, "10,2023-04-09,00:10:47,5,Male,75,Clothing,4,1e3,32.72,40"),
    ("a.csv", 14, "11,2023-04-09,00:10:47,5,Male,75,Clothing,4,1.5,32.72,40\r\r"),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, "1,2023-04-09,00:10:47,5,Female,75,Clothing,4,1.5,32.72,40\r"),
    ("c.csv", 1, HEADER),
    ("c.csv", 2, "1,2023-04-09,00:10:47,5,Female,75,Clothing,4,1.5,32.72,40"),
]


def lines(spark):
    return spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(LINES)], "line_id long, file_name string, line_no long, line string")


def test_valid_and_rejected_lines_split_the_data_lines(spark):
    parsed = exports.parse_export_lines(lines(spark))
    valid = {(r.file_name, r.line_no): r for r in exports.valid_rows(parsed).collect()}
    rejects = {(r.file_name, r.line_no): r.reason for r in exports.rejected_lines(parsed).collect()}
    assert set(valid) == {("a.csv", 2), ("a.csv", 12), ("b.csv", 2), ("c.csv", 2)}
    assert valid[("a.csv", 2)].price_per_unit == 1.5 and valid[("a.csv", 2)].total_sale == 40.0
    row = valid[("a.csv", 12)]
    assert row.transactions_id == 9 and row.age is None and row.cogs is None and row.category == "beauty"
    assert rejects == {
        ("a.csv", 4): "field_count",
        ("a.csv", 5): "missing_id",
        ("a.csv", 6): "bad_value",
        ("a.csv", 7): "bad_value",
        ("a.csv", 8): "bad_value",
        ("a.csv", 9): "bad_value",
        ("a.csv", 10): "bad_value",
        ("a.csv", 11): "bad_value",
        ("a.csv", 13): "bad_value",
        ("a.csv", 14): "bad_value",
    }


def test_resend_audit(spark):
    audit = {r.file_name: (r.lines, r.data_lines, r.duplicate_of) for r in exports.resend_audit(lines(spark)).collect()}
    assert audit["a.csv"] == (14, 12, None)
    # b ends its line with a carriage return, c does not: content differs.
    assert audit["b.csv"] == (2, 1, None) and audit["c.csv"] == (2, 1, None)
    doubled = lines(spark).unionByName(
        spark.createDataFrame([(100, "d.csv", 1, HEADER), (101, "d.csv", 2, LINES[15][2])], "line_id long, file_name string, line_no long, line string")
    )
    audit = {r.file_name: r.duplicate_of for r in exports.resend_audit(doubled).collect()}
    assert audit["b.csv"] == "d.csv" and audit["d.csv"] == "b.csv"
