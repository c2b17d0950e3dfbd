"""Column expressions on small hand-made rows, odd values included."""

from decimal import Decimal


from handloom.functions import expressions as X


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_text_match_ascii_case_only(spark):
    rows = [("Wool Scarf",), ("WOOL",), ("wóol",), ("Ärmel",), (None,), ("50% off",), ("a\\b",)]
    got = _one(spark, X.text_match("t", "wool"), rows, "t string")
    assert got == [True, True, False, False, None, False, False]
    assert _one(spark, X.text_match("t", "ärmel"), rows, "t string")[3] is False
    assert _one(spark, X.text_match("t", "50%"), rows, "t string")[5] is True
    assert _one(spark, X.text_match("t", "w_ol"), rows, "t string")[0] is True
    assert _one(spark, X.text_match("t", "a\\b"), rows, "t string")[6] is True


def test_mean_rating_half_even_exact(spark):
    rows = [(17, 4), (87, 20), (0, 0), (9, 2), (11, 2), (5, 1)]
    got = _one(spark, X.mean_rating("s", "n"), rows, "s long, n long")
    assert got == [Decimal("4.2"), Decimal("4.4"), Decimal("0.0"), Decimal("4.5"),
                   Decimal("5.5"), Decimal("5.0")]


def test_clean_text_strips_unicode_space(spark):
    rows = [("  hi\t\n",), (" x y　",), (None,), ("",)]
    assert _one(spark, X.clean_text("t"), rows, "t string") == ["hi", "x y", None, ""]


def test_image_url(spark):
    rows = [("https://a/b.jpg",), ("static/uploads/products/3_x.jpg",), ("x.jpg",), (None,),
            ("HTTP://up.jpg",)]
    got = _one(spark, X.image_url("u"), rows, "u string")
    assert got == ["https://a/b.jpg", "/static/uploads/products/3_x.jpg",
                   "/static/uploads/products/x.jpg", None, "/static/uploads/products/up.jpg"]


def test_parse_money_and_int(spark):
    rows = [(" 12.345 ",), ("12.355",), ("-3",), ("",), ("abc",), ("1e3",), ("+.5",)]
    money = _one(spark, X.parse_money("t"), rows, "t string")
    assert money == [Decimal("12.34"), Decimal("12.36"), Decimal("-3.00"), None, None, None,
                     Decimal("0.50")]
    ints = _one(spark, X.parse_int("t"), rows, "t string")
    assert ints == [None, None, -3, None, None, None, None]


def test_preview_counts_code_points(spark):
    deva = "क" * 85
    rows = [(deva,), ("short",), ("",), (None,), ("🙂" * 80,)]
    got = _one(spark, X.preview("m"), rows, "m string")
    assert got[0] == "क" * 80 + "..."
    assert got[1:4] == ["short", None, None]
    assert got[4] == "🙂" * 80


def test_money_text_and_labels(spark):
    df = spark.createDataFrame([(Decimal("1234.50"), "accepted", " 1"), (Decimal("5.00"),
                                "ordered", "rush"), (Decimal("0.00"), "pending", None)],
                               "a decimal(29,2), s string, u string")
    got = df.select(X.money_text("a"), X.request_label("s"), X.urgency_label("u")).collect()
    assert [tuple(r) for r in got] == [("₹ 1,234.50", "Approved", "Rush"),
                                       ("₹ 5.00", "Paid & Confirmed", "Standard"),
                                       ("₹ 0.00", "pending", "Standard")]


def test_effective_price(spark):
    df = spark.createDataFrame([(None, Decimal("5")), (Decimal("0"), Decimal("5")),
                                (Decimal("7"), Decimal("5"))], "f decimal(18,2), e decimal(18,2)")
    got = [r[0] for r in df.select(X.effective_price("f", "e")).collect()]
    assert got == [Decimal("5.00"), Decimal("5.00"), Decimal("7.00")]
