"""Test SimHash windows, the Hamming join and match verification against Python references."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chattertape.llm.decontamination import (
    MAX_BROADCAST_ROWS,
    STRIDES,
    find_contamination,
    join_within_hamming_distance,
    simhash_windows,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    apply_random_edits,
    make_docs_df,
    generate_text,
    write_corpus,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def similarity(left_words, right_words):
    a, b = (
        {" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))}
        for words in (left_words, right_words)
    )
    return len("".join(a & b)) / len("".join(a | b))


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    df = spark.createDataFrame(
        [(generate_text(random.Random(0), 60).split(),)], "words array<string>"
    )
    hashes = df.select(F.transform("words", lambda word: F.xxhash64(word))).first()[0]

    def bitwise_majority(window):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in window) > len(window)
        )

    assert sorted(map(tuple, simhash_windows(df, STRIDES).collect())) == [
        (size, start, to_signed_int64(bitwise_majority(hashes[start : start + size])))
        for size, stride in STRIDES.items()
        for start in range(0, 61 - size, stride)
    ]


@pytest.mark.parametrize(
    ("radius", "max_rows"), [(0, 10**6), (3, 0), (7, 10**6), (9, 0)]
)
def test_hamming_join_finds_all_pairs_within_radius(spark, radius, max_rows):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(600)
    ]
    probes = [rng.choice(targets) ^ mask for mask in flip_masks]

    def make_fingerprints_df(fingerprints, id_col):
        rows = [(i, 7, to_signed_int64(bits)) for i, bits in enumerate(fingerprints)]
        return spark.createDataFrame(rows, f"{id_col} int, size int, fingerprint long")

    pairs = join_within_hamming_distance(
        make_fingerprints_df(probes, "a"),
        make_fingerprints_df(targets, "b"),
        radius,
        max_rows,
    )
    assert set(map(tuple, pairs.collect())) == {
        (a, b)
        for a in range(600)
        for b in range(20)
        if (probes[a] ^ targets[b]).bit_count() <= radius
    }


@pytest.mark.parametrize("max_rows", [MAX_BROADCAST_ROWS, 0])
def test_flags_benchmark_copies_but_not_clean_texts(spark, max_rows):
    rng = random.Random(1)
    lengths = [2, 5, 8, 17, 18, 37, 38, 120]
    items = {
        length: generate_text(rng, length, "qua quo xi yu wy hé") for length in lengths
    }
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(30))])
    )
    expected_offsets = {}
    for item_id, item in items.items():
        for offset in range(9):
            copy = item.upper().replace(" ", ",\n") if offset % 2 else item
            expected_offsets[len(texts), item_id] = offset
            texts[len(texts)] = (
                f"{generate_text(rng, offset)} {copy} {generate_text(rng, offset % 3)}"
            )
    for offset in (0, 30_000):
        expected_offsets[len(texts), 120] = offset
        texts[len(texts)] = (
            f"{generate_text(rng, offset)} {apply_random_edits(rng, items[120], 3)}"
        )
    rows = [*items.items(), (8, items[8]), (None, None), (0, "?!")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")

    matches = find_contamination(
        make_docs_df(spark, texts), benchmark, max_broadcast_rows=max_rows
    )
    actual = matches.collect()
    assert {
        (row.doc_id, row.item_id): row.first_word for row in actual if row.item_id > 2
    } == {key: offset for key, offset in expected_offsets.items() if key[1] > 2}
    assert expected_offsets.keys() <= {(row.doc_id, row.item_id) for row in actual}
    for row in actual:
        words = texts[row.doc_id].lower().replace(",", "").split()
        passage = words[row.first_word :][: row.n_words]
        assert row.similarity == pytest.approx(
            similarity(passage, items[row.item_id].split())
        )


def find_best_passage(words, item_words):
    """Return the similarity, start offset and length of the best passage, found by brute force."""
    offsets = range(1 - len(item_words), len(words))
    passages = ((max(i, 0), words[max(i, 0) : i + len(item_words)]) for i in offsets)
    score, neg_start, length = max(
        (similarity(passage, item_words), -start, len(passage))
        for start, passage in passages
    )
    return score, -neg_start, length


def generate_variants(rng, words):
    """Return copies with words substituted, deleted, inserted or rotated, plus a truncated one."""
    pos = rng.randrange(1, len(words))
    return [
        [*words[: len(words) // 2], "zzz", *words[len(words) // 2 + 1 :]],
        apply_random_edits(rng, " ".join(words), len(words) // 8 + 1).split(),
        words[:pos] + words[pos + 1 :],
        [*words[:pos], "one", "more", *words[pos:]],
        words[pos:] + words[:pos],
        words[len(words) // 3 :],
    ]


@pytest.fixture(scope="module")
def edited_copies():
    """Return benchmark items, texts with their variants at eight offsets, and expected matches."""
    rng = random.Random(2)
    items = {
        n: generate_text(rng, n, f"qua{n} xi{n} yu{n} wy{n} hé{n}")
        for n in [2, 4, 9, *range(14, 60)]
    }
    texts, expected_matches = {}, {}
    for item_id, item in items.items():
        for variant in generate_variants(rng, item.split()):
            for offset in range(8):
                words = [
                    *generate_text(rng, offset).split(),
                    *variant,
                    *generate_text(rng, offset % 3 * 9).split(),
                ]
                if (best_match := find_best_passage(words, item.split()))[0] >= 0.5:
                    expected_matches[len(texts), item_id] = best_match
                texts[len(texts)] = " ".join(words)
    return list(items.items()), texts, expected_matches


@pytest.mark.parametrize("options", [{}, {"radius": 0, "max_broadcast_rows": 0}])
def test_edited_copy_detection_matches_brute_force_at_every_offset(
    spark, edited_copies, options
):
    items, texts, expected_matches = edited_copies
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(
        make_docs_df(spark, texts), benchmark, **options
    ).collect()
    assert len(rows) == len(expected_matches) < len(texts)
    assert {
        row[:2]: (row.similarity, row.first_word, row.n_words) for row in rows
    } == expected_matches


def test_pipeline_drops_edited_copies(spark, edited_copies, tmp_path):
    items, texts, expected_matches = edited_copies
    data_dir = write_corpus(spark, tmp_path, benchmark=items)
    clean_df = corpus_pipeline.drop_contaminated(
        spark, make_docs_df(spark, texts), data_dir
    )
    assert index_by_doc_id(clean_df).keys() == texts.keys() - {
        doc_id for doc_id, _ in expected_matches
    }
