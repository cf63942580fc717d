"""Test city vocabulary learning on a synthetic case per evidence type and on a holdout from a real vocabulary."""

import pytest

from rowmend.operators.labels import Vocabulary
from rowmend.operators.vocabulary_learning import learn_vocabulary
from rowmend.queries import inputs, labels
from tests.support.compare import assert_rows_equal

KNOWN_ALIASES = {
    "marlow": "Marlow",
    "mar": "Marlow",
    "марлов": "Marlow",
    "old marlow": "Middle Marlow",
    "middle marlow": "Marlow",
    "tarvis": "Tarvis",
    "tar": "Tarvis",
    "тарбис": "Tarvis",
    "torvis": "Torvis",
}


@pytest.mark.parametrize("repeated", ["nothing", "every row", "one typo"])
def test_detects_each_evidence_type_regardless_of_duplicate_rows(
    spark, table, repeated
):
    city_counts = {
        "Marlow": 90,
        "Tarvis": 90,
        "Torvis": 1,
        "Sålmira-on-Sea": 60,
        "Marlaw": 40,
    }
    city_counts |= {"Unknown": 30, "?": 9, None: 5}
    city_counts |= dict.fromkeys(["Mralow", "Tarviss", "Old Marlo", "SAL", "Zzyzx"], 1)
    city_counts |= dict.fromkeys(["salmira on sea\u200b", "салмира-оn-сeа"], 1)
    base_rows = list(
        enumerate(city for city, count in city_counts.items() for _ in range(count))
    )
    renamed_city_rows = [(student_id, "Fort Keld") for student_id in range(100, 103)]
    single_move_rows = [(0, "Hamlet")]
    placeholder_id_rows = [
        (-1, city) for city in ("Marlow", "Tarvis", "Marlaw", "Nowhere")
    ]
    rows = [*base_rows, *renamed_city_rows, *single_move_rows, *placeholder_id_rows]
    duplicates = {
        "nothing": [],
        "every row": rows * 9,
        "one typo": [row for row in rows if row[1] == "Mralow"] * 500,
    }
    df = table(rows + duplicates[repeated], "student long, city string")
    expected = [
        ("mralow", "Marlow", "typo"),
        ("tarviss", "Tarvis", "typo"),
        ("fort keld", "Tarvis", "same_subject"),
        ("sålmira-on-sea", "Sålmira-on-Sea", "new_label"),
        ("salmira on sea\u200b", "Sålmira-on-Sea", "same_letters"),
        ("салмира-оn-сeа", "Sålmira-on-Sea", "same_letters"),
        ("sal", "Sålmira-on-Sea", "code"),
        ("marlaw", "Marlaw", "new_label"),
        ("old marlo", "Marlow", "typo"),
        *[(spelling, None, "filler") for spelling in ("unknown", "?")],
        *[
            (spelling, None, "unresolved")
            for spelling in ("zzyzx", "hamlet", "nowhere")
        ],
    ]
    assert_rows_equal(
        learn_vocabulary(
            df, "student", "city", Vocabulary.of(spark, KNOWN_ALIASES)
        ).drop("row_count"),
        expected,
    )


def _learn_aliases(spark, table, city_counts, known_aliases):
    df = table(
        enumerate(city for city, count in city_counts.items() for _ in range(count)),
        "student long, city string",
    )
    return dict(
        learn_vocabulary(df, "student", "city", Vocabulary.of(spark, known_aliases))
        .select("spelling", "canonical")
        .collect()
    )


def test_matching_preserves_vowel_signs_but_ignores_accents(spark, table):
    city_counts = {"पटना": 50, "पाटन": 30, "Zéphor": 40, "Ze\u0301phor": 30}
    assert _learn_aliases(spark, table, city_counts, {}) == {
        "पटना": "पटना",
        "पाटन": "पाटन",
        "zéphor": "Zéphor",
        "ze\u0301phor": "Zéphor",
    }


def test_short_name_typos_match_unless_known_labels_are_equally_similar(spark, table):
    city_counts = {"Pune": 200, "Pnue": 1}
    known_aliases = {"pune": "Pune"}
    assert _learn_aliases(spark, table, city_counts, known_aliases) == {"pnue": "Pune"}
    assert _learn_aliases(
        spark,
        table,
        city_counts,
        known_aliases | {"bard": "Bard", "bart": "Bart", "barn": "Barn"},
    ) == {"pnue": None}


def test_codes_match_letters_at_any_position_in_name(spark, table):
    known_aliases = {
        (name[0] + name[10] + name[-1]).lower(): name
        for name in ("Crossingtowfax", "Westmoryfickdmarsh", "Belleavenudz")
    }
    assert (
        _learn_aliases(
            spark, table, {"Harrowingdalestoq": 50, "HAQ": 1}, known_aliases
        )["haq"]
        == "Harrowingdalestoq"
    )


def test_recovers_held_out_vocabulary_entries(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    aliases = dict(inputs.cities(spark, dataset_dir).entries.collect())
    held_out = set(sorted(aliases)[::4])
    records_df = inputs.students(spark, dataset_dir).unionByName(
        inputs.feed(spark, dataset_dir), allowMissingColumns=True
    )
    training_vocabulary = Vocabulary.of(
        spark,
        {
            spelling: label
            for spelling, label in aliases.items()
            if spelling not in held_out
        },
    )
    proposals_df = learn_vocabulary(
        records_df, "student_id", "city", training_vocabulary
    )
    proposed = dict(proposals_df.select("spelling", "canonical").dropna().collect())

    def resolve_alias(label: str) -> str:
        for _ in range(5):
            label = aliases.get(label.lower(), label)
        return label

    observed = {
        row.city.strip().lower()
        for row in records_df.select("city").dropna().distinct().collect()
    }
    correct = {
        spelling
        for spelling in held_out & set(proposed)
        if resolve_alias(proposed[spelling]) == resolve_alias(spelling)
    }
    # An alias proposed as its own canonical label does not count as recovered.
    correct = {
        s for s in correct if proposed[s].lower() != s or resolve_alias(s).lower() == s
    }
    assert len(correct) >= 0.9 * len(held_out & set(proposed))
    assert len(correct) >= 0.8 * len(held_out & observed)


def test_empty_input_returns_no_proposals(spark, empty):
    assert labels.learn_city_vocabulary(spark, str(empty)).count() == 0
