"""User functions against their native twins, Variant extraction, UDTFs, REST
helpers and the workbook reader, on inputs made up for the tests."""

import io
import json
import zipfile

from pyspark.sql import functions as F

from tidewater.functions import udfs
from tidewater.functions.udtfs import DynamicTermCounts, FixedTermCounts
from tidewater.operators import batches, nested
from tidewater.plans import devices
from tidewater.sources.rest import fetch_pages, http_enrich
from tidewater.sources.workbook import sheet_rows, workbook_scan


def test_prefix_and_square(spark):
    df = spark.createDataFrame([("apple", 2), (None, None), ("", -3)], "s string, n int")
    out = df.select(udfs.udf_prefix("s", "p_").alias("t"), udfs.udf_square("n").alias("q")).collect()
    assert [tuple(r) for r in out] == [("p_apple", 4.0), ("p_", None), ("p_", 9.0)]


def test_weighted_sum_forms_agree(spark):
    df = spark.range(0, 1000).select(
        F.col("id").cast("double").alias("a"), (2 * F.col("id")).cast("double").alias("b"),
        (3 * F.col("id")).cast("double").alias("c"),
    ).union(spark.createDataFrame([(1.0, None, 2.0)], "a double, b double, c double"))
    w = [0.5, 0.3, 0.2]
    cols = ["a", "b", "c"]
    out = df.select(
        "a", udfs.weighted_sum(cols, w).alias("n"), udfs.udf_weighted_sum(cols, w).alias("p"),
        udfs.udf_weighted_sum_arrow(cols, w).alias("r"), udfs.udf_weighted_sum_rows(cols, w).alias("o"),
    ).collect()
    for r in out:
        if r["n"] is None:
            assert r["p"] is None and r["r"] is None and r["o"] is None
        else:
            assert abs(r["n"] - 1.7 * r["a"]) < 1e-9
            assert abs(r["p"] - r["n"]) < 1e-9 and abs(r["r"] - r["n"]) < 1e-9 and abs(r["o"] - r["n"]) < 1e-9


def test_log_scale_matches_native(spark):
    vals = [0.0, 1.5, -0.5, -1.0, -3.0, None, 1e6]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = df.select(
        udfs.udf_log_scale("x").alias("u"), F.when(F.col("x") > -1, 2 * F.log1p("x")).alias("n")
    ).collect()
    for r in out:
        assert (r["u"] is None and r["n"] is None) or abs(r["u"] - r["n"]) < 1e-12


def test_parse_struct_udf_and_grouped_mean(spark):
    rows = [(1, '{"a": 1, "b": "x"}', "g"), (2, None, "g"), (3, "{broken", "h"), (4, '{"a": 7}', "h")]
    df = spark.createDataFrame(rows, "id long, payload string, grp string")
    parsed = df.select("id", udfs.udf_parse_struct("payload", "a long, b string").alias("s"))
    got = {r["id"]: (r["s"]["a"], r["s"]["b"]) for r in parsed.collect()}
    assert got == {1: (1, "x"), 2: (None, None), 3: (None, None), 4: (7, None)}
    means = df.groupBy("grp").agg(udfs.udaf_mean(F.col("id").cast("double")).alias("m"))
    assert {r["grp"]: r["m"] for r in means.collect()} == {"g": 1.5, "h": 3.5}


def test_arrow_batch_filter_ignores_batching(spark):
    df = spark.range(0, 5000).withColumn("age", (F.col("id") % 61).cast("long"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "333")
    try:
        out = batches.map_arrow_batches(df.repartition(3), batches.arrow_filter("age", ">", 30))
        assert out.count() == df.where("age > 30").count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_variant_typed_paths(spark):
    texts = ['{"user": {"name": "Ann", "n": 3, "deep": {"k": " x "}}}', '{"user": {"name": 5}}',
             "[]", "null", "{not json", None, '{"user": null}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    v = nested.parse_json("t")
    out = df.select(
        "i", nested.is_object(v).alias("obj"), nested.text_at(v, "user", "name").alias("name"),
        nested.int_at(v, "user", "n").alias("n"), nested.text_at(v, "user", "deep", "k").alias("k"),
    ).orderBy("i").collect()
    assert [tuple(r)[1:] for r in out] == [
        (True, "Ann", 3, " x "), (True, None, None, None), (False, None, None, None),
        (False, None, None, None), (False, None, None, None), (False, None, None, None),
        (True, None, None, None),
    ]


def test_body_objects_and_case_sensitive_keys(spark):
    bodies = [
        '{"page": 1, "objects": [{"id": "a", "data": {"capacity": "1", "Capacity": "2", "price": "9.5"}}], "next": 2}',
        '[{"id": "b", "data": null}, {"id": "c", "data": {"price": 3}}]',
        '{"page": 3}',
    ]
    pages = spark.createDataFrame(
        [(i + 1, None, 200, b) for i, b in enumerate(bodies)] + [(9, None, 503, None)],
        "page_id long, fetched_at timestamp_ntz, status int, body string",
    )
    rows = {(r["page_id"], r["pos"]): r for r in devices.device_objects(pages).collect()}
    assert set(rows) == {(1, 0), (2, 0), (2, 1)}
    assert (rows[(1, 0)]["capacity"], rows[(1, 0)]["capacity_alt"], rows[(1, 0)]["price"]) == ("1", "2", 9.5)
    assert rows[(2, 1)]["price"] == 3.0
    q = {r["page_id"]: r["reason"] for r in devices.quarantine(pages).collect()}
    assert q == {9: "status 503"}


def test_payload_defaults_and_price(spark):
    data = json.dumps({"color": "Red", "year": 2019, "Screen size": 14.0, "Description": None})
    df = spark.createDataFrame([("d1", "Dev", data), ("d2", None, None)], "id string, name string, data string")
    out = df.select(devices.payload_column(F.col("id"), F.col("name"), F.col("data")).alias("p")).collect()
    p1, p2 = (json.loads(r["p"]) for r in out)
    assert set(p1["data"]) == set(devices.PAYLOAD_DATA_KEYS)
    assert p1["data"]["color"] == "Red" and p1["data"]["year"] == "2019"
    assert p1["data"]["Screen size"] == "14.0" and p1["data"]["Description"] == ""
    assert p1["data"]["price"] == 200 and p2["data"]["price"] == 200 and p2["data"]["color"] == ""


def test_udtfs_count_terms(spark):
    df = spark.createDataFrame([(1, "hello world hello spark"), (2, "ka kalo  ka mi"), (3, None)], "i long, t string")
    fixed = df.lateralJoin(FixedTermCounts(F.col("t").outer())).orderBy("i").collect()
    assert [(r["count_ka"], r["count_lo"], r["count_mi"]) for r in fixed] == [(0, 0, 0), (2, 0, 1), (0, 0, 0)]
    dyn = df.lateralJoin(DynamicTermCounts(F.col("t").outer(), F.lit("spark hello world hello"))).orderBy("i")
    assert dyn.columns[-3:] == ["hello", "spark", "world"]
    assert [tuple(r)[-3:] for r in dyn.collect()][0] == (2, 1, 1)


def test_fetch_and_post_with_injected_transport(spark):
    # in-process stand-in for a remote service, made up for the test
    calls = []

    def transport(method, url, body, headers, timeout):
        calls.append(method)
        if url.endswith("/2"):
            return 503, "busy"
        return 200, json.dumps({"url": url, "body": json.loads(body) if body else None})

    reqs = spark.createDataFrame([(1, "https://svc.example.invalid/1"), (2, "https://svc.example.invalid/2")],
                                 "page_id long, url string")
    pages = {r["page_id"]: r for r in fetch_pages(reqs, transport=transport).collect()}
    assert pages[1]["status"] == 200 and json.loads(pages[1]["body"])["url"].endswith("/1")
    assert pages[2]["status"] == 503 and pages[2]["body"] is None
    payloads = spark.createDataFrame([("a", '{"x": 1}')], "device_id string, payload string")
    out = http_enrich(payloads, "https://svc.example.invalid/post", "payload", ["device_id"], transport=transport,
                      concurrency=2).first()
    assert out["status"] == 200 and out["error"] is None
    assert json.loads(out["response"])["body"] == {"x": 1}


def _xlsx(rows):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = []
    for r, row in enumerate(rows, start=1):
        cs = "".join(
            f'<c r="{chr(65 + c)}{r}" t="s"><v>{v[1]}</v></c>' if isinstance(v, tuple)
            else f'<c r="{chr(65 + c)}{r}"><v>{v}</v></c>'
            for c, v in enumerate(row) if v is not None
        )
        cells.append(f'<row r="{r}">{cs}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Other" sheetId="1" r:id="rId1"/><sheet name="Sheet1" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Col1</t></si><si><t>Col2</t></si>'
                   "<si><r><t>rich</t></r><r><t> text</t></r></si></sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(cells)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_sheet_values(spark, tmp_path):
    content = _xlsx([[("s", 0), ("s", 1)], [("s", 2), 7], [None, 3.5]])
    assert sheet_rows(content, "Sheet1") == {1: ["Col1", "Col2"], 2: ["rich text", "7"], 3: [None, "3.5"]}
    for i in range(3):
        (tmp_path / f"book{i}.xlsx").write_bytes(content)
    out = workbook_scan(spark, str(tmp_path / "*.xlsx"), "Sheet1",
                        spark.createDataFrame([], "Col1 string, Col2 double").schema)
    assert out.count() == 6
    assert {(r["Col1"], r["Col2"]) for r in out.collect()} == {(None, 3.5), ("rich text", 7.0)}


def test_package_code_travels_by_value(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from tidewater.functions import udtfs

    payload = cloudpickle.dumps((udtfs.tokens, udtfs.FixedTermCounts.func))
    code = "import pickle, sys; f, c = pickle.loads(sys.stdin.buffer.read()); print(f('a  b c'))"
    # an isolated interpreter in another folder cannot import the package itself
    out = subprocess.run([sys.executable, "-I", "-c", code], input=payload, cwd=tmp_path,
                         capture_output=True, timeout=120)
    assert out.returncode == 0, out.stderr.decode()[-500:]
    assert out.stdout.decode().strip() == "['a', 'b', 'c']"
