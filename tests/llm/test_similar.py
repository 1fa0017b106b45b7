"""Links between word-shingle sets of texts made up here, against comparing all pairs."""

import numpy as np
import pytest

from starloom.llm import similar


def plainly_linked(rows, n, percent):
    sets = {}
    for i, text in rows:
        own = (text or "").lower().split()
        found = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} or ({tuple(own)} if own else set())
        sets.setdefault(i, []).append(found)
    label = {i: i for i in sets if i is not None}
    links = [(a, b) for a in label for b in label if a < b for x in sets[a] for y in sets[b]
             if 100 * len(x & y) >= percent * len(x | y) > 0]
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sets, label


@pytest.mark.parametrize("n, percent", [(5, 80), (2, 80), (2, 60)])
def test_components_equal_all_pairs(spark, n, percent):
    """Chains of edits, so that copies at both ends differ; passages in half of the texts; copies, ties and repeated ids."""
    rng = np.random.default_rng(n)
    word = lambda k: [f"w{i}" for i in rng.integers(0, 400, k)]
    passage = word(40)
    texts = []
    for _ in range(12):
        own = word(int(rng.integers(5, 160)))
        for _ in range(15):
            for at in rng.integers(0, len(own), int(rng.integers(0, 1 + len(own) // 30))):
                own[at] = f"w{rng.integers(0, 400)}"
            texts.append(" ".join(own + passage if rng.random() < 0.3 else own))
    texts += [texts[0].upper(), texts[0], " ".join(passage), "one two", "One  two", "one", "", " \t", None, " ".join(word(30_000))]
    ids = rng.permutation(len(texts)).tolist()
    rows = list(zip(ids, texts)) + [(ids[3], texts[3]), (ids[5], texts[60]), (ids[7], None)]
    table = spark.createDataFrame([(*r, 1, 2) for r in [*rows, (None, texts[9])]], "doc_id long, text string, node int, label int")
    got = similar.similar_sets(table, shingle=n, percent=percent).collect()
    sets, label = plainly_linked(rows, n, percent)
    assert len(got) == len(rows) + 1 and len(set(label.values())) < len(label) - 20
    for r in got:
        if r.doc_id is not None:
            assert r.n_shingles in [len(s) for s in sets[r.doc_id]]
            assert r.component_id == (label[r.doc_id] if r.n_shingles else r.doc_id), r


def test_sorted_entries_that_meet_again():
    import pyarrow as pa

    keys = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5, 6]
    for size in (1, 2, 3, 20):
        batches = [pa.RecordBatch.from_pydict({"shingle": keys[i:i + size]}) for i in range(0, len(keys), size)]
        assert [k for b in similar._met_again(batches) for k in b.column(0).to_pylist()] == [1, 1, 3, 3, 3, 3, 5, 5]


def test_no_documents(spark):
    assert similar.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
