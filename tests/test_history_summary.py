"""The one-pass history summary returns what the separate latest-value, same-month and
tail-mean operators return, on a small hand-made series with gaps and NULL values."""

import datetime as dt

from demandlens.operators.series import history_summary, latest_same_month, latest_values, tail_means


def test_history_summary_matches_separate_operators(spark):
    d = dt.date
    rows = [
        (1, d(2022, 1, 1), 10.0, 1), (1, d(2022, 2, 1), None, 2), (1, d(2022, 12, 1), 30.0, 3),
        (1, d(2023, 1, 1), 40.0, 4), (1, d(2023, 2, 1), 50.0, 5), (1, d(2023, 3, 1), None, 6),
        (2, d(2021, 5, 1), 7.0, 9),
        (3, d(2020, 1, 1), None, None), (3, d(2020, 2, 1), None, 8),
    ]
    df = spark.createDataFrame(rows, "k long, date date, v double, c int")
    got = {r["k"]: r.asDict() for r in history_summary(df, ["k"], "date", "v", 3, (3, 6), ["c"]).collect()}
    lv = {r["k"]: r.asDict() for r in latest_values(df, ["k"], "date", "v", 3).collect()}
    sm = {r["k"]: r.asDict() for r in latest_same_month(df, ["k"], "date", "v").collect()}
    tm = {r["k"]: r.asDict() for r in tail_means(df, ["k"], "date", "v", (3, 6)).collect()}
    assert set(got) == {1, 2, 3}
    for k, row in got.items():
        for part in (lv[k], sm[k], tm[k]):
            for name, value in part.items():
                assert row[name] == value, (k, name, row[name], value)
    # The carried column is the latest row's value, NULL included.
    assert got[1]["c"] == 6 and got[2]["c"] == 9 and got[3]["c"] == 8
