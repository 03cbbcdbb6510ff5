"""Test compact windows against sliding minimums, and span removal against a brute-force n-gram search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_words,
    with_clashing_columns,
    split_on_whitespace,
)
from wordtide import storage
from wordtide.llm import repeated_passages
from wordtide.llm.arrays import counts_to_offsets, shingle_hashes
from wordtide.llm.compact_windows import (
    TokenIndex,
    compact_windows,
    find_candidate_spans,
    similar_spans,
    voted_ranges,
)
from wordtide.llm.repeated_passages import PassageRule, remove_repeated_spans


def get_removed_positions(row):
    return {
        pos for span in row["cut_spans"] for pos in range(span["start"], span["end"])
    }


def find_exact_repeats(texts):
    """Return, per document, the positions covered by any 50-word sequence that occurs in an earlier document."""
    first_seen, repeats = {}, []
    for doc_id, words in enumerate(texts):
        starts = [
            pos
            for pos in range(len(words) - 49)
            if first_seen.setdefault(tuple(words[pos : pos + 50]), doc_id) < doc_id
        ]
        repeats.append({start + offset for start in starts for offset in range(50)})
    return repeats


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=60), min_size=1, max_size=4),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_each_subsequence_maps_to_one_window_with_its_min_hash(texts, width):
    tokens = np.array(sum(texts, []), np.uint64)
    bounds = counts_to_offsets(list(map(len, texts)))
    unit_windows, windows = (
        compact_windows(tokens, bounds[:-1], bounds[1:], size, seed=3)
        for size in (1, width)
    )
    hashes = dict(
        zip(
            zip(unit_windows.text, unit_windows.centre),
            unit_windows.signature.view(np.uint64),
        )
    )
    expected = [
        (
            text_id,
            start,
            min(hashes[text_id, start + offset] for offset in range(width)),
        )
        for text_id in range(len(texts))
        for start in range(len(texts[text_id]) - width + 1)
    ]
    spans = zip(
        windows.text, windows.signature.view(np.uint64), windows.first, windows.last
    )
    assert (
        sorted(
            (text_id, pos, min_hash)
            for text_id, min_hash, first, last in spans
            for pos in range(first, last + 1)
        )
        == expected
    )


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9)), max_size=12),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_interval_join_finds_positions_with_min_votes(intervals, min_votes):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    voted_positions = [
        pos
        for pos in range(70)
        if ((starts <= pos) & (pos <= starts + lengths)).sum() >= min_votes
    ]
    actual = [
        pos
        for start, end in zip(*voted_ranges(starts, starts + lengths, min_votes, 3))
        for pos in range(start, end)
    ]
    assert actual == sorted(
        {pos + offset for pos in voted_positions for offset in range(3)}
    )


def test_removes_exact_repeats_despite_earlier_partial_matches(
    spark, dice, spread_joins
):
    def add_padding(passage):
        return (
            [f"w{dice.random()}" for _ in range(dice.randint(0, 90))]
            + passage
            + [f"w{dice.random()}"] * 30
        )

    passages = [
        random_words(dice, length) for length in (49, 50, 50, 51, 52, 55, 60, 120)
    ] + [["on", "and"] * 30]
    passages.append(["on"] * 70)
    texts = [add_padding(passage[:48]) for passage in passages] + [
        add_padding(passage[-48:]) for passage in passages
    ]
    texts += [
        add_padding(dice.choice(passages)) + add_padding(dice.choice(passages))
        for _ in range(60)
    ]
    texts += [
        random_words(dice, 40_000) + add_padding(passages[1]),
        random_words(dice, 80) * 3,
    ]
    rows = (
        remove_repeated_spans(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, words, expected in zip(
        rows, texts, find_exact_repeats(texts), strict=True
    ):
        assert (
            get_removed_positions(row) == expected
            or "on" in words
            and get_removed_positions(row) >= expected
        )
        assert split_on_whitespace(row["text"]) == [
            word
            for pos, word in enumerate(words)
            if pos not in get_removed_positions(row)
        ]
        assert (row["n_words"], row["n_cut_words"]) == (
            len(words),
            len(get_removed_positions(row)),
        )


def test_removes_near_duplicates_and_keeps_dissimilar_variants(spark, dice):
    originals = [random_words(dice, 130) for _ in range(30)]

    def make_variants(edit_interval):
        suffixes = ([""] * (edit_interval - 1) + [str(edit_interval)]) * 130
        variants = [
            [word + suffix for word, suffix in zip(words, suffixes)]
            for words in originals
        ]
        return [
            random_words(dice, 40) + words + random_words(dice, 40)
            for words in variants
        ]

    result_df = remove_repeated_spans(
        create_documents_df(
            spark, enumerate(originals + make_variants(45) + make_variants(12))
        )
    ).orderBy("doc_id")
    removed_positions = [get_removed_positions(row) for row in result_df.collect()]
    assert not any(removed_positions[:30] + removed_positions[60:])
    assert (
        sum(positions == set(range(40, 170)) for positions in removed_positions[30:60])
        >= 28
    )


def jaccard(left, right):
    left, right = (
        {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for words in (left, right)
    )
    return len(left & right) / len(left | right)


def test_removes_near_duplicates_when_shingles_first_occur_in_dissimilar_variants(
    spark, dice, monkeypatch
):
    def scatter_fragments(words):
        return [
            word
            for pos in range(0, 130, 10)
            for word in words[pos : pos + 14] + random_words(dice, 50)
        ]

    def replace_every_nth(words, interval, offset):
        return [
            f"new{dice.random()}" if pos % interval == offset else word
            for pos, word in enumerate(words)
        ]

    monkeypatch.setattr(repeated_passages, "_HOLDER_GROWTH", 4, raising=False)
    # Synthetic passages with deliberate edits. Half have variants in earlier documents, half earlier in the same one.
    originals = [random_words(dice, 130) for _ in range(20)]
    texts = [
        replace_every_nth(words, 12, offset)
        for words in originals[:10]
        for offset in (0, 4, 8)
    ] + originals[:10]
    texts += [
        [word for _ in range(12) for word in scatter_fragments(words)] + words
        for words in originals[10:]
    ]
    near_duplicates = [replace_every_nth(words, 45, 44) for words in originals]
    source_ids = [
        [
            doc_id
            for doc_id, words in enumerate(texts)
            if jaccard(duplicate, words[-130:]) >= 0.8
        ]
        for duplicate in near_duplicates
    ]
    assert source_ids == [[doc_id] for doc_id in range(30, 50)]
    texts += [
        random_words(dice, 40) + words + random_words(dice, 40)
        for words in near_duplicates
    ]
    rows = (
        remove_repeated_spans(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [get_removed_positions(row) for row in rows] == [set()] * 50 + [
        set(range(40, 170))
    ] * 20
    assert [
        sorted({span["source_id"] for span in row["cut_spans"]}) for row in rows[50:]
    ] == source_ids


@given(
    *[st.lists(st.integers(0, 15), min_size=1, max_size=50)] * 2,
    st.integers(1, 9),
    st.sampled_from([0.5, 0.8, 1]),
)
@settings(deadline=None, max_examples=500)
def test_candidate_spans_cover_all_similar_spans(target, source, width, threshold):
    target = np.array(target)
    source = np.array(source)
    candidates = list(
        find_candidate_spans(
            target, np.flatnonzero(np.isin(target, source)), width, threshold
        )
    )
    for start, end, _ in similar_spans(target, source, 0, width, threshold):
        assert any(low <= start and end <= high for low, high in candidates)


def reference_similar_spans(target, source, shift, width, threshold):
    """Pure-Python reference implementation of ``similar_spans`` using lists and sets."""

    def find_nearest_index(values, value, expected_pos):
        return min(
            (pos for pos, candidate in enumerate(values) if candidate == value),
            key=lambda pos: abs(pos - expected_pos),
        )

    def find_spans(shared):
        if not shared or shared[-1] + 1 - shared[0] < width:
            return []
        start, end = shared[0], shared[-1] + 1
        breaks = [i for i in range(1, len(shared)) if shared[i] > shared[i - 1] + 1]
        gaps = [shared[i] - shared[i - 1] - 1 for i in breaks]
        source_start = find_nearest_index(source, target[start], start + shift)
        left = set(target[start:end])
        right = set(
            source[
                source_start : find_nearest_index(
                    source, target[end - 1], source_start + end - start - 1
                )
                + 1
            ]
        )
        if (
            max(gaps, default=0) <= width // 2
            and len(left & right) / len(left | right) >= threshold
        ):
            return [(start, end, len(left & right) / len(left | right))]
        split_index = (
            breaks[find_nearest_index(gaps, max(gaps), len(gaps) // 2)]
            if gaps
            else None
        )
        return (
            find_spans(shared[:split_index]) + find_spans(shared[split_index:])
            if gaps
            else []
        )

    return find_spans([pos for pos, token in enumerate(target) if token in source])


@pytest.mark.parametrize(
    ("vocabulary", "width", "threshold"),
    [(3, 2, 1), (12, 4, 0.5), (40, 6, 0.8), (500, 9, 0.8)],
)
def test_batch_verification_matches_per_pair_reference(
    dice, vocabulary, width, threshold
):
    original = [dice.randrange(vocabulary) for _ in range(80)]
    tokens = [
        dice.randrange(vocabulary) if dice.random() < 0.1 else token
        for token in original * 6
    ]
    pairs, expected = [], []
    for pair_id in range(300):
        target_offset, source_offset = (
            80 * text_id for text_id in dice.sample(range(6), 2)
        )
        start, end, source_start, source_end = (
            offset + edge + dice.randrange(31)
            for offset in (target_offset, source_offset)
            for edge in (0, 50)
        )
        shift = dice.randint(-40, 40)
        pairs.append(
            (start, end, source_start, source_end, source_start - start + shift)
        )
        spans = reference_similar_spans(
            tokens[start:end], tokens[source_start:source_end], shift, width, threshold
        )
        expected += [
            (pair_id, start + span_start, start + span_end, similarity)
            for span_start, span_end, similarity in spans
        ]
    index = TokenIndex(np.array(tokens), np.arange(7) * 80)
    for token_mask in (np.ones(480, bool), np.arange(480) % 37 == 0):
        actual = index.similar_spans(np.array(pairs).T, width, threshold, token_mask)
        masked_expected = [
            span for span in expected if token_mask[span[1] : span[2]].any()
        ]
        assert (
            masked_expected
            and sorted(span for columns in actual for span in zip(*columns))
            == masked_expected
        )


def find_candidate_and_similar_pairs(
    texts, width, threshold, token_mask, trim=0, shift=0
):
    """Return two masks over pairs of ``texts``: candidates, and pairs with a similar span overlapping ``token_mask``."""
    bounds = counts_to_offsets(list(map(len, texts)))
    index = TokenIndex(np.concatenate(texts), bounds)
    text_ranges = np.stack((bounds[:-1], bounds[1:]))
    is_paired = ~np.eye(len(texts), dtype=bool)
    target_ids, source_ids = np.nonzero(is_paired)
    source_starts = bounds[source_ids] + trim
    pairs = np.stack(
        (
            bounds[target_ids],
            bounds[target_ids + 1] - trim,
            source_starts,
            bounds[source_ids + 1],
            source_starts - bounds[target_ids] + shift,
        )
    )
    is_similar = np.zeros_like(is_paired)
    for pair_ids, *_ in index.similar_spans(pairs, width, threshold, token_mask):
        is_similar[target_ids[pair_ids], source_ids[pair_ids]] = True
    return (
        index.promising_pairs(
            text_ranges, text_ranges, is_paired, width, threshold, token_mask
        ),
        is_similar,
    )


@pytest.mark.parametrize(
    ("vocabulary", "width", "threshold"),
    [(3, 2, 1), (12, 1, 0.5), (40, 6, 0.8), (500, 20, 0.8)],
)
def test_candidate_pairs_include_all_similar_pairs(
    dice, monkeypatch, vocabulary, width, threshold
):
    def make_variant(tokens):
        tokens = list(tokens)
        for _ in range(dice.randrange(8)):
            edit_pos = dice.randrange(len(tokens))
            copy_pos = dice.randrange(len(tokens))
            replacement = dice.choice(
                [[], [dice.randrange(vocabulary)], tokens[copy_pos : copy_pos + 6]]
            )
            tokens[edit_pos : edit_pos + dice.randrange(4)] = replacement
        return tokens

    monkeypatch.setattr("wordtide.llm.compact_windows._CELLS_PER_TABLE", 40 * 80)
    for _ in range(15):
        original = [dice.randrange(vocabulary) for _ in range(60)]
        texts, mask_fraction = [make_variant(original) for _ in range(40)], dice.choice(
            [0.02, 1]
        )
        token_mask = np.array(
            [dice.random() < mask_fraction for text in texts for _ in text]
        )
        trim = dice.randrange(10)
        shift = dice.randint(-20, 20)
        is_candidate, is_similar = find_candidate_and_similar_pairs(
            texts, width, threshold, token_mask, trim, shift
        )
        assert is_similar.any() and is_candidate[is_similar].all()


def test_prunes_most_pairs_below_similarity_threshold(dice):
    # Synthetic copies of 150 word IDs, with one word in every 20 deliberately replaced.
    word_ids = np.tile(np.arange(150, dtype=np.uint64), (100, 1))
    for variant in word_ids:
        variant[[start + dice.randrange(20) for start in range(0, 140, 20)]] = (
            dice.randrange(150, 10**9)
        )
    texts = [shingle_hashes(variant, 5) for variant in word_ids]
    is_candidate, is_similar = find_candidate_and_similar_pairs(
        texts, 46, 0.8, np.ones(100 * 146, bool)
    )
    assert is_candidate[is_similar].all() and is_candidate.mean() < 0.02


def test_near_duplicate_search_is_bounded_and_independent_of_block_size(
    spark, dice, monkeypatch
):
    def materialize_spy(df, path, materialize=storage.materialize):
        row_counts.append((materialized_df := materialize(df, path)).count())
        return materialized_df

    # Synthetic text with enough deliberate edits to put its copies near the similarity threshold.
    original, row_counts = random_words(dice, 300), []
    docs_df = create_documents_df(
        spark,
        [(doc_id, replace_random_words(dice, original, 7)) for doc_id in range(150)],
    )
    monkeypatch.setattr(storage, "materialize", materialize_spy)
    rows = remove_repeated_spans(docs_df).orderBy("doc_id").collect()
    assert max(row_counts) <= 150 * 300
    monkeypatch.setattr(repeated_passages, "_BLOCK_WORD_BITS", 12)
    monkeypatch.setattr(repeated_passages, "_WORDS_PER_PIECE", 5000)
    monkeypatch.setattr(repeated_passages, "_WINDOW_PAIRS_PER_SLICE", 500)
    assert remove_repeated_spans(docs_df).orderBy("doc_id").collect() == rows


def test_source_lookup_is_shared_across_blocks_in_a_band(spark, dice, monkeypatch):
    def join_spy(df, lookup_df, on, join=repeated_passages.join_spread, **options):
        joined_df = join(df, lookup_df, on, **options)
        if "slots" in joined_df.columns:
            row_counts.append((joined_df.count(), max(df.count(), lookup_df.count())))
        return joined_df

    # Synthetic text with enough deliberate edits to put its copies near the similarity threshold.
    original, row_counts = random_words(dice, 150), []
    docs_df = create_documents_df(
        spark,
        [(doc_id, replace_random_words(dice, original, 5)) for doc_id in range(300)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(repeated_passages, "_BLOCK_WORD_BITS", 12)
        patch.setattr(repeated_passages, "join_spread", join_spy)
        rows = remove_repeated_spans(docs_df).orderBy("doc_id").collect()
    assert row_counts and all(
        output_count <= input_count for output_count, input_count in row_counts
    )
    # With one block per part, the near-duplicates span several bands.
    monkeypatch.setattr(repeated_passages, "_BLOCK_WORD_BITS", 0)
    assert remove_repeated_spans(docs_df).orderBy("doc_id").collect() == rows


def test_intermediate_window_and_run_tables_are_deleted_before_search_ends(
    spark, dice, monkeypatch
):
    def materialize_spy(df, path, materialize=storage.materialize):
        columns_by_path[path] = set(df.columns)
        materialized_df = materialize(df, path)
        columns_on_disk.append(
            {
                name
                for path in columns_by_path
                if storage.StoredPath(spark, path).exists()
                for name in columns_by_path[path]
            }
        )
        return materialized_df

    passage = random_words(dice, 60)
    columns_by_path = {}
    columns_on_disk = []
    monkeypatch.setattr(storage, "materialize", materialize_spy)
    rows = (
        remove_repeated_spans(create_documents_df(spark, [(1, passage), (2, passage)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["n_cut_words"] for row in rows] == [0, 60]
    assert {"signature", "runs"} <= set().union(*columns_on_disk) - columns_on_disk[-1]


def test_handles_edge_case_rows(spark, dice):
    passage = " ".join(random_words(dice, 60))
    other_passage = " ".join(replace_random_words(dice, random_words(dice, 60), 60))
    rows = [
        (1, passage),
        (1, passage),
        (2, f" é\r\n{passage}\n\n ü "),
        (3, passage),
        (3, passage),
        (3, other_passage),
    ]
    rows += [(None, passage), (4, None), (5, ""), (6, other_passage)]
    result = remove_repeated_spans(
        with_clashing_columns(create_documents_df(spark, rows), "n_words")
    ).collect()
    expected = [
        (1, passage),
        (1, passage),
        (2, " é\r\nü "),
        (3, ""),
        (3, ""),
        (3, other_passage),
        *rows[6:9],
        (6, ""),
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert {tuple(span) for row in result for span in row["cut_spans"]} == {
        (1, 61, 1, 1),
        (0, 60, 1, 1),
        (0, 60, 3, 1),
    }
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_rejects_min_votes_above_hash_count():
    with pytest.raises(ValueError, match="min_votes"):
        PassageRule(hash_count=2, min_votes=3)
