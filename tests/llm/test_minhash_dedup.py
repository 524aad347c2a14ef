import itertools
import string

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    read_table,
    settings,
    get_shuffle_file_sizes,
)
from tierhouse.llm import queries
from tierhouse.llm.minhash_dedup import (
    LshConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tierhouse.llm.tiles import assign_tiles, plan_buckets

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(texts: list[str | None]) -> list[dict]:
    shingle_sets = []
    for words in (
        words_of(text and text.translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    component_ids = {doc_id: doc_id for doc_id in range(len(texts))}
    component_ids |= {
        row["node"]: row["component"] for row in brute_force.components(edges)
    }
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles),
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    ("slice_documents", "plans"), [(256, {}), (2, LARGE_DATA_CONF)]
)
def test_duplicate_groups_match_brute_force(spark, slice_documents, plans):
    generator = TextGenerator(1)

    def replace_words(words: list[str], num_edits: int) -> str:
        edit_positions = set(generator.sample(range(len(words)), num_edits))
        return " ".join(
            f"new{i}" if i in edit_positions else word for i, word in enumerate(words)
        )

    base, chain, passage, borderline, long_doc = map(
        generator.words, (150, 400, 60, 44, 30_000)
    )
    texts = [
        *(replace_words(base, generator.randrange(7)) for _ in range(90)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(
            " ".join(passage + generator.words(generator.randint(8, 40)))
            for _ in range(40)
        ),
        *(
            " ".join(borderline),
            " ".join(borderline[:34]),
            " ".join(borderline[15:]),
            "\t".join(base).upper(),
        ),
        *(
            replace_words(long_doc, 0),
            replace_words(long_doc, 300),
            " ".join(long_doc[:20_000]),
        ),
        *(
            "Two words",
            "two  WORDS",
            "words two",
            "É",
            "é",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]
    generator.shuffle(texts)
    with settings(spark, plans):
        lsh_config = LshConfig(slice_documents=slice_documents)
        result = near_duplicate_groups(documents(spark, texts), lsh_config)
        assert_same_rows(result, brute_force_duplicate_groups(texts))


def test_document_duplicates_query_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    texts = [row["text"] for row in read_table(sf_dir, "documents")]
    assert_same_rows(
        queries.document_duplicates(spark, sf_dir), brute_force_duplicate_groups(texts)
    )


def test_keeps_one_row_per_group_and_preserves_input_columns(spark):
    text_a = TextGenerator(2).text()
    text_b = TextGenerator(3).text()
    docs = documents(
        spark,
        [text_a, text_a, text_a, text_b, text_b, text_a, None],
        [1, 1, 2, 2, 3, None, 4],
    )
    deduplicated_df = drop_near_duplicates(with_clashing_columns(docs))
    assert_same_rows(
        deduplicated_df,
        with_clashing_columns(documents(spark, [text_a, text_a, None], [1, None, 4])),
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("own_words", "kept"), [(45, 6000), (2, 2)], ids=["template", "copies"]
)
def test_shuffle_size_is_linear_for_skewed_buckets(spark, own_words, kept):
    shared_words = TextGenerator(4).words(100)
    suffix_expr = f"array_join(transform(sequence(1, {own_words}), number -> id || '-' || number), ' ')"
    # The first and shortest document shares LSH buckets with all others but is a duplicate of none.
    text_expr = f"if(id = 0, '{' '.join(shared_words[:75])}', '{' '.join(shared_words)} ' || {suffix_expr}) AS text"
    docs = spark.range(6000).selectExpr("id AS doc_id", text_expr)
    existing_files = get_shuffle_file_sizes(spark)
    assert near_duplicate_groups(docs).filter("kept").count() == kept
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    assert shuffle_bytes < 6000 * 10_000


def test_tile_assignments_are_linear_for_large_known_group(spark):
    columns = ("id AS node", "least(id, 5) AS group", "0 AS bucket", "1 AS load")
    entries = spark.range(20_000).selectExpr(*columns)
    tile_sizes = (
        assign_tiles(plan_buckets(entries, slice_load=100)).groupBy("tile").count()
    )
    max_size, total_size = tile_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_size < 160
    assert total_size == 19_995 + 5 * (1 + 200)
