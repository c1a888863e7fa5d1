"""Tests for the six extractors on hand-written annotations. All sentences and names are fictional."""

import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill import (
    EntityExtractor,
    GraphPatternExtractor,
    InvalidCall,
    RelationPatternExtractor,
    RuleAnnotator,
    TokenPatternExtractor,
    VerbRelationExtractor,
)
from factmill.errors import BadPattern, MissingName, UnknownType
from factmill.model import sentences_type
from factmill.operators.patterns import Branch, GraphPattern, Node, TokenTest
from tests import brute_force
from tests.support import assert_same_rows, get_executed_plan, collect_rows

DONATION_PATTERN = (
    "([ner:/PERSON|ORGANIZATION|LOCATION/]+) (?:[]* [lemma:donate]) ([ner:MONEY]+)"
)


def _parse_document(document):
    """Parse a document in shorthand notation into its text and annotated sentences.

    Sentences are separated by ' // ' and have the form 'word/lemma/ner ... | gov-reln-dep ...'.
    A '~' prefix omits the space before a word.
    """
    text, sentences = "", []
    for idx, sentence in enumerate(document.split(" // ")):
        words, _, edges = sentence.partition(" | ")
        tokens = []
        for i, token in enumerate(words.split()):
            word, lemma, ner = (*token.lstrip("~").split("/"), "", "")[:3]
            text += ("" if token[0] == "~" else " ") + word
            tokens.append(
                (
                    i,
                    word,
                    lemma or word.lower(),
                    "X",
                    ner or "O",
                    len(text) - len(word),
                    len(text),
                )
            )
        parsed_edges = [
            (int(gov), reln, int(dep))
            for gov, reln, dep in (edge.split("-") for edge in edges.split())
        ]
        sentences.append((idx, tokens, parsed_edges))
    return text, sentences


def make_annotated_df(spark, *documents):
    schema = StructType.fromDDL("row int, text string").add(
        "sentences", sentences_type()
    )
    return spark.createDataFrame(
        [
            (row_id, *(_parse_document(doc) if doc else (None, None)))
            for row_id, doc in enumerate(documents)
        ],
        schema,
    )


def collect_matches(extractor, df):
    return collect_rows(extractor(df).drop("text", "sentences"))


class TestEntities:
    @pytest.fixture
    def rows(self, spark):
        return make_annotated_df(
            spark,
            "Ana//PERSON Q//PERSON Ruiz//PERSON gave £//MONEY ~31million//MONEY to Bo//PERSON // Lind//PERSON left",
            "Nothing here",
            None,
            "Elm//LOCATION thanks Elm//LOCATION and Ruiz//PERSON",
        )

    def test_returns_one_row_per_word_in_text_order(self, rows):
        assert collect_matches(EntityExtractor("person", False), rows) == [
            *((0, word) for word in ("Ana", "Q", "Ruiz", "Bo", "Lind")),
            (3, "Ruiz"),
        ]
        assert collect_matches(
            EntityExtractor("LOCATION", False, details=["match_pos"]), rows
        ) == [(3, "Elm", 0), (3, "Elm", 1)]

    def test_merges_consecutive_words_across_sentence_boundaries(self, rows):
        assert collect_matches(EntityExtractor("PERSON", True), rows) == [
            (0, "Ana Q Ruiz"),
            (0, "Bo Lind"),
            (3, "Ruiz"),
        ]
        assert collect_matches(EntityExtractor("Money", True), rows) == [
            (0, "£ 31million")
        ]

    def test_first_last_mode_keeps_only_first_and_last_word(self, rows):
        extractor = EntityExtractor("PERSON", True, join="first_last")
        assert collect_matches(extractor, rows) == [
            (0, "Ana Ruiz"),
            (0, "Bo Lind"),
            (3, "Ruiz"),
        ]


class TestGraphs:
    @pytest.fixture
    def rows(self, spark):
        return make_annotated_df(
            spark,
            "Ana and Bo donated/donate tents and pumps | 3-nsubj-0 3-nsubj-2 3-dobj-4 3-dobj-6 3-dobj-6",
            "Please donate gloves | 1-dobj-2 // Please donate gloves | 1-dobj-2",
            "Ana Donates/donate | 1-nsubj-0 1-dobj-9",
            "Donate/donate now | 0-advmod-1",
            "Gloves were donated/donate by Bo | 2-nsubjpass-0 2-agent-4",
            "Please donate gloves | 1-dobj-2",
            None,
        )

    _BOTH = [
        *(
            (0, subj, obj, "donated")
            for subj in ("Ana", "Bo")
            for obj in ("tents", "pumps")
        ),
        (4, "Bo", "Gloves", "donated"),
    ]

    def test_relation_pattern_keeps_duplicate_triples(self, rows):
        pattern = "{lemma:donate}=verb ?>/nsubj|agent|xsubj|NNP/ {}=subject >/dobj|iobj|nsubjpass/ {}=object"
        null_subject_rows = [(row_id, None, "gloves", "donate") for row_id in (1, 1, 5)]
        assert_same_rows(
            collect_matches(RelationPatternExtractor(pattern), rows),
            self._BOTH + null_subject_rows,
        )

    def test_verb_relation_deduplicates_triples_per_row(self, rows):
        partial_triples = [
            (1, None, "gloves", "donate"),
            (5, None, "gloves", "donate"),
            (2, "Ana", None, "Donates"),
        ]
        assert_same_rows(
            collect_matches(VerbRelationExtractor("donate"), rows),
            self._BOTH + partial_triples,
        )

    def test_named_captures_become_columns_and_relations_require_full_match(self, rows):
        extractor = GraphPatternExtractor("{lemma:donate} >/.*subj|num.*/=reln {}=who")
        assert extractor(rows).columns == [
            "row",
            "text",
            "sentences",
            "match",
            "reln",
            "who",
        ]
        expected = [
            (0, "donated", "nsubj", "Ana"),
            (0, "donated", "nsubj", "Bo"),
            (2, "Donates", "nsubj", "Ana"),
        ]
        assert collect_matches(extractor, rows) == expected

    def test_optional_relation_is_null_only_when_no_edge_matches(self, rows):
        extractor = GraphPatternExtractor(
            "{word:/[Dd]onate[ds]/} ?>/nsubj|agent/ {word:Bo}=who"
        )
        assert collect_matches(extractor, rows) == [
            (0, "donated", "Bo"),
            (2, "Donates", None),
            (4, "donated", "Bo"),
        ]

    @pytest.mark.parametrize(
        "pattern",
        [
            "{pos:/VB.*/;lemma:/s.*/} !>/neg/ {} >/nsubj/=r {ner:PERSON;pos:NNP}=a",
            "{pos:VBZ} !>/dobj/ ({} >/.*/ {ner:O})",
            "{} ?>/ccomp/=r ({}=a >/dobj/ {}=b ?>/nsubj/=s {}=c) >/agent/ {}=d",
            "{} >/.*comp/ ({}=a !>/neg/ {} ?>/n.*/ ({}=b >/.*obj/=r {}=c))",
        ],
    )
    def test_nested_and_negated_relations_match_brute_force_reference(
        self, spark, odd, pattern
    ):
        extractor = GraphPatternExtractor(pattern)
        expected = [
            (article["article_id"], *match.values())
            for article in odd["parsed_articles"]
            for match in brute_force.find_graph_matches(pattern, article["sentences"])
        ]
        assert len(expected) > 5
        assert_same_rows(
            extractor(odd.frame(spark, "parsed_articles")).select(
                "article_id", *extractor.columns
            ),
            expected,
        )

    def test_accepts_graph_pattern_object(self, rows):
        pattern = GraphPattern(
            Node(TokenTest("lemma", "donate")), (Branch("agent", Node(name="who")),)
        )
        assert pattern == GraphPattern.parse("{lemma:donate} >/agent/ {}=who")
        assert collect_matches(GraphPatternExtractor(pattern), rows) == [
            (4, "donated", "Bo")
        ]


def _generate_pattern(rng, depth=0):
    def generate_element():
        if depth < 2 and rng.random() < 0.4:
            body = f"({rng.choice(['', '?:'])}{_generate_pattern(rng, depth + 1)})"
        else:
            body = rng.choice(["[]", "[word:a]", "[word:b]", "[word:/b|c/]"])
        return body + rng.choice(["", "", "*", "+", "?"])

    return " ".join(generate_element() for _ in range(rng.randint(1, 3 - depth)))


def _generate_alternation(rng, depth=0):
    def generate_element(quantifiers):
        if depth < 2 and rng.random() < 0.4:
            body = f"({rng.choice(['', '?:'])}{_generate_alternation(rng, depth + 1)})"
        else:
            body = rng.choice(["[]", "[word:a]", "[word:b]", "[word:/b|c/]"])
        return body + rng.choice(quantifiers)

    def generate_sequence():
        optional = [generate_element(["*", "?", "{0,2}"])] * rng.randint(0, 1)
        elements = [generate_element(["", "", "+", "{2}", "{1,3}", "{2,}"]), *optional]
        return " ".join(rng.sample(elements, len(elements)))

    return " | ".join(
        generate_sequence() for _ in range(rng.randint(1, 3 - bool(depth)))
    )


def _find_backtracking_matches(pattern, df):
    return [
        (
            row["row"],
            *(brute_force.get_surface_text(row["text"], tokens) for tokens in groups),
        )
        for row in df.toArrow().to_pylist()
        for groups in brute_force.find_token_matches(pattern, row["sentences"])
    ]


class TestTokenPatterns:
    def test_capture_groups_preserve_original_spacing(self, spark):
        df = make_annotated_df(
            spark,
            "Ana//PERSON Ruiz//PERSON donates/donate $//MONEY ~31million//MONEY today",
            "Oak//ORGANIZATION owner Bo//PERSON will donate $//MONEY ~50//MONEY million//MONEY",
            "Bo//PERSON left // They donate $//MONEY ~5//MONEY",
            None,
        )
        assert TokenPatternExtractor(DONATION_PATTERN).columns == (
            "match",
            "groupNum1",
            "groupNum2",
        )
        assert collect_matches(TokenPatternExtractor(DONATION_PATTERN), df) == [
            (0, "Ana Ruiz donates $31million", "Ana Ruiz", "$31million"),
            (1, "Oak owner Bo will donate $50 million", "Oak", "$50 million"),
        ]

    def test_unmatched_group_is_null_and_empty_matches_are_dropped(self, spark):
        df = make_annotated_df(spark, "a b c a")
        assert collect_matches(
            TokenPatternExtractor("([word:a])? ([word:b]*)"), df
        ) == [
            (0, "a b", "a", "b"),
            (0, "a", "a", None),
        ]

    def test_quotes_and_backslashes_in_regex_are_preserved(self, spark):
        assert collect_matches(
            TokenPatternExtractor(r"[word:/\w+'s|\$\{x}/]"),
            make_annotated_df(spark, "it's ${x} its"),
        ) == [
            (0, "it's"),
            (0, "${x}"),
        ]

    def test_repeated_group_matches_very_long_list(self, spark):
        df = make_annotated_df(
            spark, " , ".join(f"p{i}//LOCATION" for i in range(20_000)) + " end"
        )
        ((_, full_match, first, last),) = collect_matches(
            TokenPatternExtractor(
                "([ner:LOCATION]+) (?:[word:/,/] ([ner:LOCATION]+))+"
            ),
            df,
        )
        assert (full_match.count(","), first, last) == (19_999, "p0", "p19999")
        assert (
            len(
                collect_matches(
                    TokenPatternExtractor(
                        "(?:[word:/,/] ([ner:LOCATION]+))+ [word:end]"
                    ),
                    df,
                )
            )
            == 1
        )

    def test_runtime_scales_linearly_with_matches_per_text(self, spark):
        def time_extraction(count):
            df = make_annotated_df(
                spark, " ".join(f"é{k}//LOCATION ," for k in range(count))
            )
            start_time = time.perf_counter()
            assert collect_matches(
                TokenPatternExtractor("([ner:LOCATION]) []"), df
            ) == [(0, f"é{k} ,", f"é{k}") for k in range(count)]
            return time.perf_counter() - start_time

        assert time_extraction(5_000) * 16 > time_extraction(40_000)

    @pytest.mark.parametrize(
        "pattern",
        [
            "[word:a]{2}",
            "([word:a]{2,}) ([]{0,2}) [word:c]",
            "([word:/a|b/ & lemma:/b|c/] ([word:a])?){1,3} ([]{1,2})",
            "(?:([word:a]+) []{0,1}){2,3} [word:b]",
        ],
    )
    def test_counted_repetitions_match_backtracking_reference(self, spark, pattern):
        rng = random.Random(0)
        df = make_annotated_df(
            spark,
            *(" ".join(rng.choices("aabbc", k=rng.randint(1, 14))) for _ in range(200)),
        )
        expected = _find_backtracking_matches(pattern, df)
        assert (
            expected and collect_matches(TokenPatternExtractor(pattern), df) == expected
        )

    @pytest.mark.parametrize(
        "pattern",
        [
            "[word:b] ([]{0,500}) [word:c]",
            "([word:a]{70}) ([]{65,})",
            "([word:a] ([word:/a|b/])){30,200} [word:/b|c/]",
            "(?:([word:a]{1,50}) [word:b]?){2,3000}",
        ],
    )
    def test_supports_large_repetition_counts(self, spark, pattern):
        rng = random.Random(1)
        df = make_annotated_df(
            spark,
            *(
                " ".join(rng.choices("abc", (200, 2, 1), k=100 * i + 1))
                for i in range(16)
            ),
        )
        expected = _find_backtracking_matches(pattern, df)
        assert (
            len(expected) > 5
            and collect_matches(TokenPatternExtractor(pattern), df) == expected
        )

    def test_plan_size_and_runtime_do_not_grow_with_repetition_count(self, spark):
        small, large = (
            TokenPatternExtractor(f"([word:a] []{{0,{count}}}) [word:b]")
            for count in (7, 777_777_777)
        )
        assert large.matches("text", "sentences").replace(
            "777777777", "7"
        ) == small.matches("text", "sentences")
        ((_, full_match, _),) = collect_matches(
            large, make_annotated_df(spark, "a b " * 20_000)
        )
        assert len(full_match) == 79_999
        nested_matches = collect_matches(
            TokenPatternExtractor("(?:[]{1,50}){50}"),
            make_annotated_df(spark, "a " * 2550, "a " * 49),
        )
        assert [
            (row_id, full_match.count("a")) for row_id, full_match in nested_matches
        ] == [(0, 2500), (0, 50)]

    @pytest.mark.parametrize("seed", range(20))
    def test_random_alternations_and_quantifiers_match_backtracking_reference(
        self, spark, seed
    ):
        rng = random.Random(seed)
        pattern = _generate_alternation(rng)
        df = make_annotated_df(
            spark,
            *(" ".join(rng.choices("aabbc", k=rng.randint(1, 12))) for _ in range(80)),
        )
        assert collect_matches(
            TokenPatternExtractor(pattern), df
        ) == _find_backtracking_matches(pattern, df), pattern

    def test_nested_quantifiers_avoid_catastrophic_backtracking(self, spark):
        df = make_annotated_df(spark, "b " + "a " * 20_000)
        assert (
            collect_matches(TokenPatternExtractor("([word:a]+ []*)+ [word:b]"), df)
            == []
        )

    @pytest.mark.parametrize("seed", range(30))
    def test_random_patterns_match_backtracking_reference(self, spark, seed):
        rng = random.Random(seed)
        pattern = _generate_pattern(rng)
        documents = [
            " ".join(rng.choices("aabbc", k=rng.randint(1, 9))) for _ in range(60)
        ]
        df = make_annotated_df(spark, *documents)
        expected = _find_backtracking_matches(pattern, df)
        assert collect_matches(TokenPatternExtractor(pattern), df) == expected, pattern


@pytest.mark.parametrize(
    ("error", "extractor", "arguments"),
    [
        (TypeError, EntityExtractor, ["PERSON"]),
        (TypeError, EntityExtractor, ["PERSON", True, 7]),
        (InvalidCall, EntityExtractor, [124, False]),
        (InvalidCall, EntityExtractor, ["PERSON", "false"]),
        (UnknownType, EntityExtractor, ["DEGREE", False]),
        (TypeError, RelationPatternExtractor, []),
        (
            MissingName,
            RelationPatternExtractor,
            ["{} >/nsubj/ {}=subject ?>/dobj/ {}=object"],
        ),
        (
            MissingName,
            RelationPatternExtractor,
            ["{}=verb >/nsubj/ {} ?>/dobj/ {}=object"],
        ),
        (
            MissingName,
            RelationPatternExtractor,
            ["{}=verb >/nsubj/ {}=subject ?>/dobj/ {}"],
        ),
        (
            BadPattern,
            RelationPatternExtractor,
            ["{}=verb ??>/nsubj/ {}=subject >/dobj/ {}=object"],
        ),
        (InvalidCall, RelationPatternExtractor, [7]),
        (TypeError, VerbRelationExtractor, []),
        (InvalidCall, VerbRelationExtractor, [1]),
        (BadPattern, VerbRelationExtractor, ["say}"]),
        (TypeError, GraphPatternExtractor, []),
        (BadPattern, GraphPatternExtractor, ["({}=head >/.*subj//=reln {}=dependent)"]),
        (BadPattern, GraphPatternExtractor, ["{} >/dobj/"]),
        (BadPattern, GraphPatternExtractor, ["{} >/xcomp/ ({} >/dobj/ {}"]),
        (BadPattern, GraphPatternExtractor, ["{} !>/neg/ {}=denial"]),
        (BadPattern, GraphPatternExtractor, ["{lemma:plan;}"]),
        (TypeError, TokenPatternExtractor, []),
        (BadPattern, TokenPatternExtractor, ["[]{3,2}"]),
        (BadPattern, TokenPatternExtractor, ["([] |)"]),
        (BadPattern, TokenPatternExtractor, ["/{tag:NP.*}/"]),
        (BadPattern, TokenPatternExtractor, ["([] []"]),
    ],
)
def test_constructor_rejects_invalid_arguments(error, extractor, arguments):
    with pytest.raises(error):
        extractor(*arguments)


def test_incompatible_input_is_rejected_before_reading_data(spark):
    df = make_annotated_df(spark, "a")
    person_extractor = EntityExtractor("PERSON", False)
    for text_col in ("a constant sentence", "row", F.lit("text")):
        with pytest.raises(InvalidCall):
            person_extractor(df, text_col)
    with pytest.raises(InvalidCall, match="sentences is missing"):
        person_extractor(df.drop("sentences"))
    with pytest.raises(InvalidCall, match="ENTITIES"):
        person_extractor(df, annotations=RuleAnnotator())
    with pytest.raises(BadPattern):
        GraphPatternExtractor("{} >/(dobj/ {}")(df)


def test_raw_text_extraction_plan_has_no_shuffle_or_python_udf(spark, odd):
    annotator = RuleAnnotator(
        odd.frame(spark, "gazetteer"), odd.frame(spark, "lexicon")
    )
    matches_df = TokenPatternExtractor(DONATION_PATTERN)(
        odd.frame(spark, "posts"), annotations=annotator
    )
    plan = get_executed_plan(matches_df.filter("username = 'ann'").select("match"))
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        "EqualTo(username,ann)" in plan
        and "ReadSchema: struct<username:string,text:string>" in plan
    )
