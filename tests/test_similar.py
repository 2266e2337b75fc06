import random

from tidewater.operators.similar import close_pairs, nearest_known


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_no_close_pair_is_missed(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé𝄞") for _ in range(rng.randrange(8))) for _ in range(150)} | {"", "a long name with spaces", "a lnog name with spaces"}
    df = spark.createDataFrame([(x,) for x in words] + [(None,), ("ab",)], "v string")
    for distance in (0, 1, 2):
        want = {(a, b, edits(a, b)) for a in words | {"ab"} for b in words | {"ab"} if edits(a, b) <= distance}
        got = [tuple(r) for r in close_pairs(df, df, distance).collect()]
        assert len(got) == len(want) and set(got) == want


def test_forms_of_values_are_never_broadcast(spark, capsys):
    values = spark.range(500).selectExpr("concat('name ', id) AS v")
    close_pairs(values, values).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_ties_and_far_values_are_left_alone(spark):
    values = spark.createDataFrame([(x,) for x in ["emial", "cat", "remote", "bar", None, "bar"]], "v string")
    known = spark.createDataFrame([("email",), ("car",), ("cart",), ("bat",)], "k string")
    got = {r["value"]: (r["match"], r["distance"]) for r in nearest_known(values, known).collect()}
    assert got == {"emial": ("email", 2), "cat": (None, None), "remote": (None, None), "bar": (None, None)}
