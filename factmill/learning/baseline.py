"""A small pure-Python statistical model that serves as a baseline and as an example for ``ExternalAnnotator``.

Training uses Spark to compute two tables from parsed articles: the most frequent tags per word, and the most frequent
dependency attachment per part-of-speech (POS) trigram. These tables are the entire model. The word table grows with the
corpus, so Spark looks up the entries each text needs; tasks load only the attachment table, whose size is bounded by
the tag set.
"""

import json
from collections.abc import Callable

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmill.annotation.external import ExternalAnnotator, Model
from factmill.annotation.flat import explode_per_sentence, explode_tokens
from factmill.functions.arrays import each
from factmill.functions.dependencies import valid_edges
from factmill.functions.quoting import identifier, literal, struct
from factmill.model import NO_ENTITY, Layer
from factmill.plans.lookup import INLINE_LIMIT, Lookup
from factmill.plans.sizing import SizeLimit
from factmill.sources.files import get_arrow_fs_and_path

_TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}'-]+|\P{IsWhite_Space}")
_TAG_FIELDS = ("lemma", "pos", "ner")


def _most_frequent_value(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    counts = df.dropna(subset=value_col).groupBy(*keys, value_col).count()
    return counts.groupBy(*keys).agg(
        F.min(F.struct(-F.col("count"), value_col))[value_col].alias(value_col)
    )


def save_word_tags(articles: DataFrame, folder: str) -> None:
    """Save each word's most frequent lemma, POS tag and entity tag, skipping fields the articles do not have."""
    tokens = explode_tokens(articles)
    fields = [name for name in _TAG_FIELDS if name in tokens.columns]
    top_tags = _most_frequent_value(
        tokens.unpivot("word", fields, "field", "tag"), ["word", "field"], "tag"
    )
    top_tags.groupBy("word").pivot("field", fields).agg(F.min("tag")).write.parquet(
        f"{folder}/words"
    )


def save_attachments(articles: DataFrame, folder: str) -> None:
    """Save the middle token's most frequent attachment (relation, head's coarse POS, direction) per POS trigram."""
    trigram = ", ".join(
        f"coalesce(get(tokens, edge.dep + {offset}).pos, '')" for offset in (-1, 0, 1)
    )
    head = struct(
        reln="edge.reln",
        head="left(tokens[edge.gov].pos, 2)",
        leftward="edge.gov < edge.dep",
    )
    examples = each(
        valid_edges("tokens", "edges"),
        f"edge -> {struct(around=f'array({trigram})', attachment=head)}",
    )
    top_attachments = _most_frequent_value(
        explode_per_sentence(articles, examples), ["around"], "attachment"
    )
    top_attachments.select("around", "attachment.*").write.parquet(
        f"{folder}/attachments"
    )


def load_word_tags(
    spark: SparkSession, folder: str, limit: SizeLimit = INLINE_LIMIT
) -> Lookup:
    """Load the table written by :func:`save_word_tags`. Above ``limit`` it is read by key; no text is shuffled."""
    words = spark.read.parquet(f"{folder}/words")
    return Lookup(
        words.select(F.col("word").alias("key"), F.struct("*").alias("value")),
        limit,
        by_key=True,
    )


class BaselineAnnotator(ExternalAnnotator):
    """Runs a baseline model, passing it JSON that holds the ``text`` and the tags of its ``known`` words."""

    def __init__(
        self,
        words: Lookup,
        load_model: Callable[[], Model],
        provides: Layer = Layer.ALL,
    ):
        super().__init__(load_model, provides)
        self._words = words

    def attempt(self, df: DataFrame, text: str, output: str, failure: str) -> DataFrame:
        """Look up the tags for the words in each text, then run the model."""
        column = identifier(text)
        words = f"array(array_distinct(regexp_extract_all(coalesce({column}, ''), {literal(_TOKEN.pattern)}, 0)))"
        tagged = self._words.map(df, words, "item", "value", "_tagged")
        payload = f"if({column} IS NULL, NULL, to_json({struct(text=column, known='array_compact(_tagged[0])')}))"
        # A single-row explode keeps the nested lambdas out of the Python UDF call, where Spark cannot plan them.
        tagged = tagged.withColumn("_tagged", F.explode(F.array(F.expr(payload))))
        return super().attempt(tagged, "_tagged", output, failure).drop("_tagged")


def _parse_tagged_input(payload: str) -> tuple[str, dict[str, dict]]:
    data = json.loads(payload)
    return data["text"], {
        row["word"]: {name: row[name] for name in _TAG_FIELDS if row.get(name)}
        for row in data["known"]
    }


def _rows(uri: str) -> list[dict]:
    file_system, path = get_arrow_fs_and_path(uri)
    return pq.read_table(path, filesystem=file_system).to_pylist()


def _tokens(text: str) -> list[dict]:
    return [
        {"word": match[0], "begin_char": match.start(), "end_char": match.end()}
        for match in _TOKEN.finditer(text)
    ]


def load_entity_tagger() -> Model:
    """Return a model that treats each text as a single sentence and tags only entities."""

    def tag(payload: str) -> list[dict]:
        text, word_tags = _parse_tagged_input(payload)
        return [
            {
                "tokens": [
                    t | {"ner": word_tags.get(t["word"], {}).get("ner", NO_ENTITY)}
                    for t in _tokens(text)
                ]
            }
        ]

    return tag


def _edges(tokens: list[dict], attachments: dict[tuple, dict]) -> list[dict]:
    """Attach each token to the nearest token with the expected coarse POS tag in the expected direction."""
    pos_tags = ["", *(token["pos"] for token in tokens), ""]
    edges = []
    for leftward, indices in (
        (True, range(len(tokens))),
        (False, reversed(range(len(tokens)))),
    ):
        nearest_by_pos = {}
        for i in indices:
            rule = attachments.get(tuple(pos_tags[i : i + 3]))
            if rule and rule["leftward"] == leftward and rule["head"] in nearest_by_pos:
                edges.append(
                    {
                        "gov": nearest_by_pos[rule["head"]],
                        "reln": rule["reln"],
                        "dep": i,
                    }
                )
            nearest_by_pos[pos_tags[i + 1][:2]] = i
    return edges


def load_parser(folder: str) -> Model:
    """Load a model for all layers. Sentences end at ``. ! ?`` before whitespace; unknown words default to nouns."""
    attachments = {tuple(row["around"]): row for row in _rows(f"{folder}/attachments")}

    def parse(payload: str) -> list[dict]:
        text, word_tags = _parse_tagged_input(payload)
        sentences = [[]]
        for token in _tokens(text):
            word, end = token["word"], token["end_char"]
            default_tags = {
                "lemma": word.lower(),
                "pos": "NNP" if word[0].isupper() else "NN",
                "ner": NO_ENTITY,
            }
            sentences[-1].append(token | default_tags | word_tags.get(word, {}))
            if word in ".!?" and text[end : end + 1].isspace():
                sentences.append([])
        return [
            {"tokens": tokens, "edges": _edges(tokens, attachments)}
            for tokens in sentences
            if tokens
        ]

    return parse
