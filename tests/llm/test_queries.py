"""Every query and pipeline stage on made-up tables: odd rows, clashing columns, and none at all."""

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from telemetron.llm import queries, stages
from telemetron.session import new_work_dir

WORDS = "amber birch cedar delta ember fable grove haven inlet jolly karst lumen maple north ocean prism quartz river".split()


def prose(seed, n=60):
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + ("\n" if i % 9 == 8 else "") for i in range(n))


# Invented texts; the passwords and notices in them are made up too.
TEXTS = [
    *(prose(i) for i in range(30)), prose(3), prose(3), prose(4) + " x", "", None, " \n\t", "é😀漢 ñ" * 30,
    'api_key = "abcd1234efgh" and token: zzzzzz9', "Released under the MIT License. " + prose(31), "bad bad bad bad " * 20, "<P>" + prose(32),
]
COLUMNS = {
    "find_secrets": "doc_id n_assign n_access n_hex base_sha256 spans",
    "mix_sources": "doc_id size source_size target taken shards",
    "score_toxicity": "doc_id held_out score predicted",
    "remove_repeats": "doc_id n_bytes n_removed n_spans kept_sha256",
    "group_by_simhash": "doc_id fingerprint component_id",
    "score_quality": "doc_id held_out score predicted",
    "round_trip_tokens": "doc_id n_tokens ids_sha256 decoded_sha256",
    "group_exact_copies": "doc_id keep_id group_size kept text_sha256",
    "find_licenses": "doc_id license first_word last_word contained",
    "group_embeddings": "vec_id n_links component_id kept",
    "fill_in_middle": "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
    "apply_line_rules": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept n_removed_lines n_removed_words",
    "compare_sources": "lang source part item value rank",
}


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    found = [(i, t, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{i % 4}") for i, t in enumerate(TEXTS)]
    return [*found, found[2], (None, prose(40), "en", "s1"), (None, None, None, None)]


def _write(spark, name, rows):
    folder = new_work_dir(spark, name)
    # Columns that operators use inside are in the tables already, with other contents.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", *(f"'x' as {c}" for c in ("id", "again_id", "gone_id", "its_id", "row", "score", "kept", "shard", "size", "n")))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(i % 5 > 0), int("bad" in (r[1] or ""))) for i, r in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = [(r[0], [float(i % 3), 1.0, float(i % 2)] if i % 7 else None, f"l{i % 2}") for i, r in enumerate(rows)]
    vectors = vectors and [*((v or 0, *r) for v, *r in vectors[:30]), (99, [float("nan"), 1.0, 0.0], "l1"), (98, [1.0, 1.0, 0.0], None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label string").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, rows):
    return _write(spark, "test-queries", rows)


@pytest.fixture(scope="module")
def empty(spark):
    return _write(spark, "test-queries-empty", [])


@pytest.fixture(scope="module")
def results(spark, folder):
    return {name: getattr(queries, name)(spark, folder).collect() for name in COLUMNS}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_empty_tables(spark, empty, name):
    found = getattr(queries, name)(spark, empty)
    assert found.columns == COLUMNS[name].split() and found.count() == 0


def test_one_row_per_document(results, rows):
    ids = Counter(r[0] for r in rows)
    for name, found in results.items():
        if name not in ("find_licenses", "group_embeddings", "compare_sources"):
            assert Counter(r.doc_id for r in found) == ids, name


def test_digests(results, rows):
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    by_id = {name: {r[0]: r for r in found if r[0] is not None} for name, found in results.items()}
    for i, text in texts.items():
        assert by_id["round_trip_tokens"][i].decoded_sha256 == sha(text)
        assert by_id["group_exact_copies"][i].text_sha256 == sha(text)
        assert by_id["fill_in_middle"][i].restored_sha256 == sha(text)
        assert by_id["apply_line_rules"][i].n_words == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert by_id["mix_sources"][i].taken == by_id["mix_sources"][i].size * len(by_id["mix_sources"][i].shards)
        if not by_id["remove_repeats"][i].n_removed:
            assert by_id["remove_repeats"][i].kept_sha256 == sha(text)
    secret = next(i for i, t in texts.items() if t and "api_key" in t)
    found = by_id["find_secrets"][secret]
    assert (found.n_assign, found.base_sha256) == (2, sha("assign:0:23,assign:29:43"))
    assert [r.license for r in results["find_licenses"]] == ["MIT"]
    copies = [i for i, t in texts.items() if t == texts[3]]
    assert {by_id["group_exact_copies"][i].keep_id for i in copies} == {max(copies)}
    assert {by_id["group_by_simhash"][i].component_id for i in copies} == {min(copies)}
    for name, rest in (("score_toxicity", (3, 1)), ("score_quality", (5, 0))):
        from zlib import crc32

        assert all(r.held_out == (crc32(str(i).encode()) % rest[0] == rest[1]) for i, r in by_id[name].items())


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, folder, empty, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert {r.doc_id for r in found.collect()} <= {r.doc_id for r in docs.collect()}
    assert stage(spark, docs.limit(0), empty).count() == 0


def test_stages_drop_copies(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [r.text or "" for r in stages.drop_exact_copies(spark, docs, folder).collect()]
    assert len(kept) == len(set(kept)) and set(kept) == {r.text or "" for r in docs.collect()}


def test_whole_pipeline(spark, folder, empty):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "ids", "text_sha256", "decoded_sha256"]
    rows = found.collect()
    assert rows and all(r.text_sha256 == r.decoded_sha256 for r in rows)
    assert corpus_pipeline.run(spark, empty).count() == 0
