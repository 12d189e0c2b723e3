"""Top-k search and web archives, against brute force on small made-up rows."""

import io
import zipfile

import numpy as np
import pyarrow as pa

from quorum.llm import top_k, warc


def test_top_k_equals_brute_force_with_ties(spark):
    draw = np.random.default_rng(9)
    vectors = draw.integers(-3, 4, (300, 20)).astype(float)
    vectors[50:120] = vectors[50]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<double>")
    got = [tuple(r) for r in top_k.top_k(rows.where("id % 10 = 0"), rows, 5).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 10):
        score = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(300), -score)) if k != q][:5]
        want += [(q, place + 1, int(k), float(score[k])) for place, k in enumerate(best)]
    assert got == want
    assert top_k.top_k(rows.limit(0), rows, 5).count() == 0


def test_unusable_vectors(spark):
    rows = spark.createDataFrame([([1.0],), (None,), ([],), ([None],), ([float("nan")],), ([float("inf")],)], "v array<double>")
    assert [r[0] for r in rows.select(top_k.usable(rows["v"])).collect()] == [True] + [False] * 5


def test_archives_give_every_page_back(spark, tmp_path):
    pages = [(1, "http://a.example/ x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 100_000), (6, "u\n", "\r\n\r\n")]
    rows = warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    folder = f"file://{tmp_path}"
    got = {r["page_id"]: r for r in warc.read_packages(warc.write_packages(rows, folder, "2024-01-01T00:00:00Z"), folder).collect()}
    refers = {1: 2, 3: 4}
    for page, _, html in pages:
        payload, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(payload), warc.payload_digest(payload), refers.get(page))
        assert r["payload"] == (None if page in refers else payload)
        assert r["record_type"] == ("revisit" if page in refers else "response")


def test_stored_members_are_found_with_64_bit_entries():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("a.txt", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("b.txt", b"second")
        package.writestr("packed.txt", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    whole = out.getvalue()
    found = warc.stored_members(pa.PythonFile(io.BytesIO(whole), mode="r"))
    assert {name: whole[at:at + size] for name, (at, size) in found.items()} == {"a.txt": b"first", "b.txt": b"second"}


def test_folders_get_the_scheme_of_their_store(spark):
    assert warc.whole_address(spark, "/some/folder") == warc.whole_address(spark, "file:///some/folder") == "file:///some/folder"
