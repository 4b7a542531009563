import random
import re
from collections import Counter

import pytest

from emberlake.llm.mixing import cyclic_weights, mix_sources
from tests.llm.corpora import documents, with_clashing_columns, split_words

SCHEMA = "doc_id long, text string, source string"


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def make_weights_df(spark, weights):
    return documents(spark, weights, "source string, weight double")


@pytest.mark.usefixtures("as_if_large")
def test_every_prefix_of_mix_matches_target_proportions(spark):
    rng = random.Random(0)
    weights = {"hot": 1.0, "small": 5.0, "b": 2.0, "c": 2.5, None: 0.5}
    sources = rng.choices(list(weights), [50, 2, 20, 15, 13], k=3000)
    rows = [
        (doc_id, "w " * rng.randrange(1, 20), source)
        for doc_id, source in enumerate(sources)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_reference_targets(sizes, weights, 1.25, 2)
    mix = mix_sources(
        documents(spark, rows, SCHEMA), make_weights_df(spark, weights.items()), 1.25, 2
    )

    sampled = mix.documents.orderBy("mix_position").collect()
    words_by_source = Counter()
    words_by_doc = Counter()
    assert [row.mix_position for row in sampled] == list(range(len(sampled)))
    for row in sampled:
        assert row.epoch == words_by_source[row.source] // sizes[row.source]
        words_by_source[row.source] += len(split_words(row.text))
        words_by_doc[row.doc_id] += len(split_words(row.text))
        progress = words_by_source.total() / sum(targets.values())
        assert all(
            abs(words_by_source[source] - progress * target) < 40
            for source, target in targets.items()
        )
    assert 0 <= 1.25 * sizes.total() - words_by_source.total() < 20

    accounts = sorted(mix.accounts.collect())
    assert accounts == [
        (
            doc_id,
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
            words_by_doc[doc_id],
        )
        for doc_id, text, source in rows
    ]
    assert {row.taken / row.size for row in accounts} == {0, 1, 2}
    reordered_mix = mix_sources(
        documents(spark, rows[::-1], SCHEMA, 1),
        make_weights_df(spark, weights.items()),
        1.25,
        2,
    )
    assert sorted(reordered_mix.accounts.collect()) == accounts


def test_weights_cycle_over_sources_in_code_point_order(spark):
    sorted_sources = ["", "B", "a", "src10", "src2", "ﬀ", "😀", None]
    docs = documents(
        spark, [(1, None, source) for source in sorted_sources[::-1] * 2], SCHEMA
    )
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sorted_sources, [5, 2, 1] * 3)
    )


def test_handles_edge_case_rows_with_infeasible_budget(spark, capsys):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (2, None, "x"),
        (3, " ", "empty"),
        (4, "d", "unweighted"),
    ]
    rows += [(5, "w " * 100_000, None), (None, "e", "x")]
    docs = with_clashing_columns(
        documents(spark, rows, SCHEMA), "size", "epoch", "serial", "target"
    )
    mix = mix_sources(
        docs,
        make_weights_df(
            spark, [("x", 1.0), ("empty", 9.0), (None, 1.0), ("absent", 1.0)]
        ),
        9,
        2,
    )
    assert sorted(mix.accounts.collect()) == [
        (1, 1, 5, 10, 2),
        (1, 2, 5, 10, 4),
        (1, 2, 5, 10, 4),
        (2, 0, 5, 10, 0),
        (3, 0, 0, 0, 0),
        (4, 1, 1, 0, 0),
        (5, 100_000, 100_000, 200_000, 200_000),
    ]
    sample_counts = Counter((row.text[:3], row.size) for row in mix.documents.collect())
    assert sample_counts == {
        ("a b", "extra"): 4,
        ("c", "extra"): 2,
        ("w w", "extra"): 2,
    }
    mix.documents.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], SCHEMA)
    mix = mix_sources(docs, cyclic_weights(docs, (1,)))
    assert mix.accounts.collect() == mix.documents.collect() == []
