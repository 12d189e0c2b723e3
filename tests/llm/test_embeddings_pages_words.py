"""Whitening, main text and spelling variants, against plain computations on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quorum.llm import main_text, spelling, whitening


def _vectors(spark, vectors):
    return spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def test_whitening_equals_the_dense_decomposition(spark):
    x = np.random.default_rng(3).standard_normal((400, 50)) * np.linspace(1, 4, 50)
    got = whitening.whitened_components(_vectors(spark, x.tolist())).orderBy("vec_id", "component").toPandas()
    whole = np.floor(64 * x).astype(np.int64) + 1_000_000
    near = (len(x) * whole - whole.sum(axis=0)) / len(x)
    values, vectors = np.linalg.eigh(near.T @ near / len(x))
    want = (near @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :32]
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(400, 32)), np.abs(want), atol=1e-8)
    assert np.allclose(got["explained"][:32], values[::-1][:32] / values.sum(), rtol=1e-10)
    exact = [sum(int(d) ** 2 for d in len(x) * row - whole.sum(axis=0)) for row in whole]
    assert got["deviation"][::32].tolist() == exact
    assert got["identity_error"].max() < 1e-12


def test_leading_eigenpairs_of_a_matrix_larger_than_the_basis():
    a = np.random.default_rng(5).standard_normal((300, 300))
    matrix = a @ a.T
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, 300, 6, 1e-13 * np.trace(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * np.trace(matrix)


def test_whitening_of_odd_rows(spark):
    few = whitening.whitened_components(_vectors(spark, [[1.0, 2.0, 0.0], [3.0, 1.0, 0.0], [3.0, 1.0, 0.0], None, [], [1.0], [None, 1.0, 2.0],
                                                         [float("nan"), 1.0, 2.0], [float("inf"), 1.0, 2.0]]).withColumn("component", F.lit("x")))
    rows = few.collect()  # these three vectors lie on one line
    assert {(r["vec_id"], r["component"], r["n"]) for r in rows} == {(0, 1, 3), (1, 1, 3), (2, 1, 3)}
    assert sum(r["whitened"] ** 2 for r in rows) == pytest.approx(3)
    assert whitening.whitened_components(_vectors(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened_components(_vectors(spark, [])).count() == 0


def test_deviations_beyond_64_bits():
    far = np.array([[3_000_000_000], [-3_000_000_000]])
    assert whitening.deviations(far, 2, far.sum(axis=0)).to_pylist() == [36 * 10**18] * 2


PROSE = "A sentence of the story that goes on for quite a while, as prose does. " * 4


@pytest.mark.parametrize(("html", "text"), [
    (None, []), ("", []), ("<p> </p><br>", []), ("a &lt;b&gt;\n &eacute;", ["a <b> é"]),
    # Markup that names its parts, with ends left out and text that looks like markup in a script.
    (f"<nav><a href=1>Home</a></nav><div class='ad'>{PROSE}</div><article><script>'</p>'</script><h1>Title</h1><p><b>{PROSE}<br><p>End."
     f"<div class=comments><p>{PROSE}</div></article><footer>&copy; us", ["Title", PROSE, "End."]),
    # Markup that names nothing: links, prose and a line at the end.
    (f"<div><a href=1>Home</a> <a href=2>News</a></div><div><h2>Title</h2><div>{PROSE}</div><div>Short.</div><div>{PROSE}</div></div>"
     "<div><a href=3>About</a></div>", ["Title", PROSE, "Short.", PROSE]),
    (f"<form><p>{PROSE}</p><button>Send</button></form>", [PROSE]),
    (f"<p>{PROSE}<!-- cut off", [PROSE]),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == "\n".join(t.strip() for t in text)


def test_main_text_of_a_table_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>one</p>", "x"), (1, "<p>one</p>", "y"), (2, None, "z")], "page_id long, html string, text string")
    assert sorted(map(tuple, main_text.extract_main_text(pages).collect())) == [(1, "one"), (1, "one"), (2, "")]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def _one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_near_words_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LIST_LENGTH", 3)  # so that grams of every length come up
    draw = np.random.default_rng(8)
    words = sorted({"".join(draw.choice(list("abé"), draw.integers(7, 10))) for _ in range(500)})
    got = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    assert sorted((r["word"], r["near"]) for r in got.collect()) == sorted((a, b) for a in words for b in words if _one_edit_apart(a, b))


def test_variants_lead_to_the_last_form(spark):
    # Made-up words, some misspelt on purpose.
    count = {"lettering": 1000, "letterin": 100, "leterin": 2, "lettring": 3, "Lettering": 200, "letteringz": 101, "another": 5}
    texts = [(" ".join([w] * n), w) for w, n in count.items()] + [(None, ""), ("", ""), ("short ones", "")]
    got = {r["word"]: tuple(r)[1:] for r in spelling.document_variants(spark.createDataFrame(texts, "text string, word string")).collect()}
    assert got == {"lettering": (None, "lettering", 1200, 3, None), "letterin": ("lettering", "lettering", 100, 2, 1200),
                   "leterin": ("letterin", "lettering", 2, 1, 100), "lettring": ("lettering", "lettering", 3, 1, 1200),
                   "letteringz": ("lettering", "lettering", 101, 1, 1200), "another": (None, "another", 5, 0, None)}
    assert spelling.document_variants(spark.createDataFrame([], "text string")).count() == 0


def test_equally_frequent_forms_go_by_code_points(spark):
    words = spark.createDataFrame([("abcdefz", 50), ("abcdefé", 50), ("abcdefx", 2)], "word string, n long")
    assert {r["word"]: r["form"] for r in spelling.spelling_variants(words).collect()}["abcdefx"] == "abcdefz"
