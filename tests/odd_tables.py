"""Generate a small version of every input table, filled with edge cases.

All data is synthetic: the names, the posts, and the deliberately corrupted annotations, XML files and JSON lines.
A tiny vocabulary and a fixed seed make otherwise rare cases, such as ties and overlaps, common.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 3, 13, tzinfo=UTC)

_ENTITY_NAMES = [
    "Ana Ruiz",
    "Ruiz",
    "Bo Lind",
    "Lind",
    "Port Elm",
    "Elm",
    "Elm Trust",
    "Zoë Åker",
    "Май",
    "Ash & Co",
    "May",
]
_WORDS = (
    "donates donated Donate says said SAY dies died is be and AND , , the to of flood tents ponies glass bus we "
    "$ £ € 5 12 1,200.50 31million million Billion dollars USD euros % percent 9:30 10:5 pm noon 2025-03-01 Monday "
    "today march @relief_org #help @ # https://x.example/a?b=1. http:// HTTP://x a-b a--b -c 3.a 1.,2 "
    "😀 é\u0301 ٣ ² _ . ! ? ... ( ' \x1c \0 \u200b"
).split(" ")
_CLAUSES = [
    "Ana Ruiz donates $ 5 million",
    "Elm Trust donated 12 euros",
    "Lind , Ruiz and we died",
    "Bo  Lind says",
]
_SEPARATORS = [" "] * 12 + [
    "",
    "  ",
    "\n",
    " \n\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\r\n",
    "\u3000",
]

_ANNOTATED_PHRASES = [
    "Ana/ana/NNP/PERSON Ruiz/ruiz/NNP/PERSON",
    "Ana/ana/NNP/PERSON Ruis/ruis/NNP/PERSON",
    "Bo/bo/NNP/PERSON Lind/lind/NNP/PERSON",
    "Zoë/zoë/NNP/PERSON Åker😀/åker/NNP/PERSON",
    "RUIZ/ruiz/NNP/PERSON",
    "Lind/lind/NNP/PERSON",
    "Port/port/NNP/LOCATION Elm/elm/NNP/LOCATION",
    "Elm/elm/NNP/LOCATION ,/,/,/O Май/май/NNP/LOCATION and/and/CC/O Oak/oak/NNP/LOCATION",
    "Elm/elm/NNP/ORGANIZATION Trust/trust/NNP/ORGANIZATION",
    "A:1/a/NNP/ORGANIZATION",
    "donates/donate/VBZ/O $/$/$/MONEY 1,200.5/1/CD/MONEY K/k/CD/MONEY",
    "donated/donate/VBD/O 5/5/CD/MONEY euros/euro/NNS/MONEY",
    "€/€/$/MONEY 999999999999.99/9/CD/MONEY billion/billion/CD/MONEY to/to/TO/O Oak/oak/NNP/LOCATION",
    "Wet/wet/JJ/O flood/flood/NN/O tents/tent/NNS/O",
    "1,200/1/CD/NUMBER",
    "1234567890/1/CD/NUMBER",
    "Monday/monday/NNP/DATE",
    "noon/noon/NN/TIME",
    "Elmish/elmish/JJ/MISC",
    *(
        f"{verb}s/{verb}/VBZ/O"
        for verb in ("say", "say", "die", "give", "send", "fund", "visit")
    ),
]
_RELATIONS = (
    "nsubj nsubj nsubj agent xsubj dobj dobj iobj nsubjpass num number ccomp ccomp neg conj_and nn prep_in prep_near "
    "prep_on tmod"
).split()

XML_FILES = {
    "main.xml": (
        "valid",
        '<?xml version="1.0"?><!-- note --><dictionary><entity id="LOCATION"><entry> Elm\n</entry><entry/>'
        "<entry><![CDATA[Port]]> &#69;lm</entry><entry>Elm</entry></entity>"
        '<entity id="TIME"><entry>never</entry></entity>'
        '<entity id="LOCATION"><entry>М<!-- x -->ай</entry></entity>'
        '<entity id="ORGANIZATION"><entry>Ash &amp; Co</entry><entry>Trust</entry></entity></dictionary>',
    ),
    "no entries+%.xml": ("valid", '<dictionary> <entity id="DATE"/> </dictionary>'),
    "latin.xml": (
        "valid",
        '<?xml version="1.0" encoding="ISO-8859-1"?><dictionary><entity id="PERSON"><entry>Zoë\xa0</entry></entity>'
        "</dictionary>",
    ),
    "_case.xml": (
        "invalid",
        '<list><ENTITY id="person"><Entry>Bo  Lind</Entry></ENTITY></list>',
    ),
    ".hidden.xml": (
        "valid",
        '<dictionary><entity id="DATE"><entry>today</entry></entity></dictionary>',
    ),
    "long" * 49
    + ".xml": (
        "valid",
        '<dictionary><entity id="&#68;ATE"><entry>May</entry></entity></dictionary>',
    ),
    "nested.xml": (
        "invalid",
        '<entity id="PERSON"><entity id="PERSON"><entry>1</entry></entity><entry>a<b>c</b>d</entry>'
        "<x><entry>no</entry></x></entity>",
    ),
    "no_id.xml": (
        "invalid",
        '<dictionary><entity id="DATE"><entry>x</entry></entity><entity/></dictionary>',
    ),
    "other_id.xml": (
        "invalid",
        '<dictionary><entity id="SHIP"><entry>x</entry></entity></dictionary>',
    ),
    "no_blocks.xml": ("invalid", "<dictionary/>"),
    "loose_text.xml": (
        "invalid",
        '<dictionary><entity id="DATE">\xa0<entry>x</entry></entity></dictionary>',
    ),
    "attribute.xml": (
        "invalid",
        '<dictionary><entity id="DATE"><entry n="1">x</entry></entity></dictionary>',
    ),
    "cut.xml": ("malformed", '<dictionary><entity id="DATE"><entry>x</entry></entity>'),
    "ampersand.xml": (
        "malformed",
        '<dictionary><entity id="DATE"><entry>a & b</entry></entity></dictionary>',
    ),
    "two_roots.xml": ("malformed", "<dictionary/><dictionary/>"),
    "empty.xml": ("malformed", ""),
    "unreadable.xml": ("unreadable", None),
}

_TEXT_COLUMN_ARG = ("column", "text")
# Each rule is (extractor, arguments, expected status, expected result columns).
RULES = [
    ("entity", ["person", ("bool", "true"), _TEXT_COLUMN_ARG], "ok", "match"),
    (
        "entity",
        ["MONEY", ("bool", "false"), _TEXT_COLUMN_ARG, ("int", None)],
        "ok",
        "match",
    ),
    ("dictionary", ["Location", "main.xml", _TEXT_COLUMN_ARG], "ok", "match"),
    ("dictionary", ["Location", "main.xml", _TEXT_COLUMN_ARG], "ok", "match"),
    ("dictionary", ["TIME", "main.xml", _TEXT_COLUMN_ARG], "ok", "match"),
    ("dictionary", ["PERCENT", "main.xml", _TEXT_COLUMN_ARG], "ok", "match"),
    ("dictionary", ["PERSON", "nested.xml", _TEXT_COLUMN_ARG], "ok", "match"),
    ("dictionary", ["PERSON", "_case.xml", _TEXT_COLUMN_ARG], "ok", "match"),
    ("relation_verb", ["say", _TEXT_COLUMN_ARG], "ok", "subject,object,verb"),
    (
        "relation_pattern",
        ["{}=verb ?>/dobj/ {}=object ?>/nsubj/ {pos:NNP}=subject", _TEXT_COLUMN_ARG],
        "ok",
        "subject,object,verb",
    ),
    ("graph_pattern", ["{lemma:die}", _TEXT_COLUMN_ARG], "ok", "match"),
    (
        "graph_pattern",
        ["{}=text >/n.*/=B {}=a >/.*/ {ner:/P.*/}=a", _TEXT_COLUMN_ARG],
        "ok",
        "match,text,B,a",
    ),
    (
        "graph_pattern",
        ["{}=b >/nn/ {}=rule_id", _TEXT_COLUMN_ARG],
        "ok",
        "match,b,rule_id",
    ),
    ("token_pattern", ["[ner:PERSON]*", _TEXT_COLUMN_ARG], "ok", "match"),
    (
        "token_pattern",
        ["(([pos:NNP])+ (?:[]? [ner:O])) [word:/'|.*s/]", _TEXT_COLUMN_ARG],
        "ok",
        "match,groupNum1,groupNum2",
    ),
    ("token_pattern", [r"[word:/\Q$/]", _TEXT_COLUMN_ARG], "ok", "match"),
    (None, ["say", _TEXT_COLUMN_ARG], "unknown_extractor", None),
    ("Entity", None, "unknown_extractor", None),
    ("entity", None, "too_few_arguments", None),
    ("dictionary", [("int", "1"), _TEXT_COLUMN_ARG], "too_few_arguments", None),
    ("entity", ["SHIP", "true", _TEXT_COLUMN_ARG], "bad_argument", None),
    ("entity", ["DATE", ("bool", "yes"), _TEXT_COLUMN_ARG], "bad_argument", None),
    ("entity", ["DATE", ("bool", "true"), ("column", "outlet")], "bad_argument", None),
    ("relation_verb", [("string", None), _TEXT_COLUMN_ARG], "bad_argument", None),
    ("relation_verb", [None, _TEXT_COLUMN_ARG], "bad_argument", None),
    ("dictionary", ["SHIP", "lost.xml", _TEXT_COLUMN_ARG], "unknown_type", None),
    ("dictionary", ["DATE", "lost.xml", _TEXT_COLUMN_ARG], "bad_dictionary", None),
    ("dictionary", ["DATE", "no_id.xml", _TEXT_COLUMN_ARG], "bad_dictionary", None),
    (
        "dictionary",
        ["DATE", "unreadable.xml", _TEXT_COLUMN_ARG],
        "bad_dictionary",
        None,
    ),
    ("relation_verb", ["say it", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("relation_verb", ["", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("relation_pattern", ["{} >/(dobj/ {}", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("graph_pattern", ["{word:/a)(b/}", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("graph_pattern", ["{tag:NN}", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("token_pattern", ["", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("token_pattern", ["[]*?", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("token_pattern", ["[word:/*/]", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("token_pattern", ["[word:/(?x)a#/]", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("token_pattern", ["[]{1,2}", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("token_pattern", ["[pos:NN & ner:O]", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("graph_pattern", ["{pos:NN;ner:O}", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("graph_pattern", ["{} !>/neg/ {}", _TEXT_COLUMN_ARG], "bad_pattern", None),
    ("graph_pattern", ["{} >/dobj/ ({})", _TEXT_COLUMN_ARG], "bad_pattern", None),
    (
        "relation_pattern",
        ["{}=verb >/nsubj/ {}=subject >/dobj/=object {}", _TEXT_COLUMN_ARG],
        "missing_name",
        None,
    ),
]

_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    '"text"',
    "{}",
    '[{"post_id":1,"text":"a"}]',
    '{"post_id":1,"text":"a"',
    '{"post_id":1,"text":"a"} x',
    '{"post_id":1,"text":"a"}]',
    '{"post_id":1,"text":"a"},2',
    '{"post_id":1,"text":"a"}{}',
    '{"post_id":1,"text":"a",}',
    "{'post_id':1,'text':'a'}",
    '{"post_id":01,"text":"a"}',
    '{"post_id":1,"text":"a\tb"}',
    '{"post_id":1,"text":"a","x":NaN}',
    '{"POST_ID":1,"text":"a"}',
    '{"x":{"post_id":1},"text":"a"}',
    '{"post_id":1,"text":"a","x":1,"x":2}',
    ' {"post_id":-9223372036854775808,"text":" \\ud83d\\ude00\\n\\"\\\\ ","username":""}\n',
    '{"post_id":9223372036854775807,"text":"","username":7,"posted_at":7,"x":1e999}',
    *(
        f'{{"post_id":{invalid_id},"text":"a"}}'
        for invalid_id in (
            "9223372036854775808",
            "9" * 50,
            "1.0",
            "1e3",
            '"1"',
            "true",
            "null",
        )
    ),
    *(
        f'{{"post_id":1,"text":{invalid_text}}}'
        for invalid_text in ("null", "7", '["a"]', '{"body":"a"}', "false")
    ),
    *(
        f'{{"post_id":1,"text":"a","posted_at":"{timestamp}"}}'
        for timestamp in (
            "2025-03-01T08:55:45+05:30",
            "2025-03-01T08:55:45.25-0100",
            "2025-03-01T08:55Z",
            "2024-02-29T23:59:59Z",
            "2025-02-29T00:00:00Z",
            "2025-03-01T25:00:00Z",
            "2025-03-01T08:61:00Z",
            "2025-03-01T08:55:45",
            "2025-03-01",
            "now",
        )
    ),
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TOKEN_TYPE = pa.struct(
    [
        ("i", pa.int32()),
        *((name, pa.string()) for name in ("word", "lemma", "pos", "ner")),
    ]
    + [("begin_char", pa.int32()), ("end_char", pa.int32())]
)
_EDGE_TYPE = pa.struct(
    [("gov", pa.int32()), ("reln", pa.string()), ("dep", pa.int32())]
)
_COLUMN_TYPE_OVERRIDES = {
    "sentences": pa.list_(
        pa.struct(
            [
                ("idx", pa.int32()),
                ("tokens", pa.list_(_TOKEN_TYPE)),
                ("edges", pa.list_(_EDGE_TYPE)),
            ]
        )
    ),
    "trust_score": pa.decimal128(5, 2),
    **dict.fromkeys(
        ("posted_at", "received_at", "published_at", "revised_at", "edited_at"),
        _TIMESTAMP_TYPE,
    ),
}


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def moment(self, days=4):
        """Return a timestamp on a half-hour boundary, or a microsecond off it, to hit every time limit exactly."""
        half_hours = 48 * self.randrange(days) + self.randrange(-3, 6)
        return START_TIME + timedelta(
            minutes=30 * half_hours, microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def text(self, max_parts=25):
        parts = self.choices(
            _WORDS + 2 * _ENTITY_NAMES + 2 * _CLAUSES, k=self.randrange(max_parts)
        )
        return self.maybe(
            "".join(self.choice(_SEPARATORS) + part for part in parts)
            + self.choice(_SEPARATORS)
        )

    def posts(self):
        posts = []
        for post_id in range(300):
            posted_at = self.moment()
            posts += self.choice([1, 1, 1, 1, 2, 3]) * [
                {
                    "post_id": post_id,
                    "username": self.maybe(
                        self.choice(["ann", "ann", "ann", "Ann", "ann ", "", "bo"])
                    ),
                    "text": self.text(),
                    "posted_at": self.maybe(posted_at),
                    "received_at": posted_at
                    + timedelta(minutes=self.choice([0, 0, 1, 60, -60, 61, -61, 3000])),
                    "channels": self.choice([None, [], ["a", None]]),
                    "geo": self.choice([None, {"lat": None, "lon": 1.5}]),
                    "trust_score": self.maybe(Decimal("12.50")),
                }
            ]
        self.shuffle(posts)
        return posts

    def sentence(self, idx, text):
        tokens = []
        rare_location = f"K{''.join(self.choices('aeioulmnr', k=6))}/k/NNP/LOCATION"
        for i, token_spec in enumerate(
            " ".join(
                self.choices([*_ANNOTATED_PHRASES, rare_location], k=self.randrange(7))
            ).split()
        ):
            word, lemma, pos, ner = token_spec.split("/")
            text += self.choice([" ", " ", " ", "  ", "\n"])
            begin = len(text) + self.choice([0] * 60 + [1, 2, 900])
            tags = {
                name: self.maybe(value, 0.02)
                for name, value in zip(("lemma", "pos", "ner"), (lemma, pos, ner))
            }
            tokens.append(
                {
                    "i": i,
                    "word": word,
                    **tags,
                    "begin_char": begin,
                    "end_char": begin + len(word),
                }
            )
            text += word
        endpoints = [*range(len(tokens))] * 12 + [-1, len(tokens), None]
        governors = (
            endpoints
            + [token["i"] for token in tokens if (token["pos"] or "").startswith("VB")]
            * 80
        )
        edges = [
            {
                "gov": self.choice(governors),
                "reln": self.maybe(self.choice(_RELATIONS), 0.02),
                "dep": self.choice(endpoints),
            }
            for _ in range(self.randrange(3 * len(tokens) + 1))
        ]
        edges += edges[: self.choice([0, 0, 2])]
        return {
            "idx": idx,
            "tokens": tokens or self.maybe([], 0.5),
            "edges": self.maybe(edges, 0.05),
        }, text

    def article(self, article_id):
        sentences, text = [], ""
        for idx in range(self.choice([0, 1, 1, 2, 3, 12])):
            sentence, text = self.sentence(idx, text)
            sentences.append(sentence)
        return {
            "article_id": article_id,
            "outlet": self.maybe(self.choice("xyz")),
            "published_at": self.maybe(self.moment()),
            "text": self.maybe(text),
            "sentences": self.maybe(sentences),
        }

    def term(self):
        entity = self.choice(
            [
                "PERSON",
                "person",
                "LOCATION",
                "Location",
                "ORGANIZATION",
                "MONEY",
                "SHIP",
            ]
        )
        edge_cases = [
            "",
            " Elm",
            "elm",
            "$",
            ".",
            "(",
            "\0",
            "😀",
            "é",
            "12",
            "ana ruiz",
            "Ana Ruizz",
            "Ana Rui",
            "aaa",
            "aaaa",
            "Oak",
        ]
        return {
            "entity": self.maybe(entity),
            "entry": self.maybe(self.choice(2 * _ENTITY_NAMES + _CLAUSES + edge_cases)),
        }


def _make_conjoined_subject_article(article_id):
    """Build an article that random generation is unlikely to produce.

    It has conjoined subjects, a repeated name, a duplicate edge and a negation edge with an out-of-range dependent.
    """
    text, tokens = "", []
    for i, word in enumerate(["Lind", "and", "Ruiz", "visits", "Ruiz"]):
        lemma, pos, ner = (
            (word.lower(), "NNP", "PERSON")
            if word.istitle()
            else (word.rstrip("s"), None, "O")
        )
        offsets = {"begin_char": len(text), "end_char": len(text) + len(word)}
        tokens.append(
            {"i": i, "word": word, "lemma": lemma, "pos": pos, "ner": ner, **offsets}
        )
        text += f"{word} "
    edges = [
        (3, "nsubj", 0),
        (3, "nsubj", 2),
        (3, "agent", 4),
        (0, "conj_and", 2),
        (0, "conj_and", 2),
        (3, "neg", 5),
    ]
    sentence = {
        "idx": 0,
        "tokens": tokens,
        "edges": [dict(zip(("gov", "reln", "dep"), edge)) for edge in edges],
    }
    return {
        "article_id": article_id,
        "outlet": "x",
        "published_at": START_TIME,
        "text": text,
        "sentences": [sentence],
    }


def _make_rule_argument(spec):
    if isinstance(spec, str):
        return {"kind": "string", "val": spec}
    return spec and {"kind": spec[0], "val": spec[1]}


def generate_edge_case_tables(seed=7):
    """Return the rows of every table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    lexicon_entries = (
        "donates/donate/VBZ/3 donated/donate/VBD/2 donated/donated/JJ/2 donate/donate/VB/1 says/say/VBZ/1 say/say/VB/1 "
        "said/say/VBD/5 said/said/JJ/3 said/said/JJ/3 dies/die/VBZ/2 dies/die/NNS/2 died/die/VBD/1 is/be/VBZ/1 "
        "be/be/VB/1 and/and/CC/1 the/the/DT/1 to/to/TO/1 we/we/PRP/1 may/may/MD/1 zoë/zoë/NNP/-1"
    )
    gazetteer_entries = (
        "Ana Ruiz/PERSON|Ruiz/PERSON|Ruiz/LOCATION| Bo   Lind /PERSON|Port Elm/LOCATION|Port Elm/LOCATION|"
        "Elm/ORGANIZATION|Elm/LOCATION|Elm Trust/ORGANIZATION|Ash&Co/ORGANIZATION|Май/LOCATION|May/PERSON|Lind/person|"
        "Zoë Åker/MISC| /PERSON|5 million/ORGANIZATION"
    )
    return {
        "posts": generator.posts(),
        "post_revisions": [
            {
                "revision_id": k,
                "post_id": generator.randrange(270, 305),
                "revised_at": generator.moment(days=1),
                "kind": generator.choice(["edit", "edit", "edit", "delete", "Edit"]),
                "text": generator.text(),
            }
            for k in range(120)
        ],
        "feed_lines": [
            {"line_id": k, "file_name": "a.jsonl", "payload": line}
            for k, line in enumerate(_PAYLOADS)
        ],
        "parsed_articles": [
            *map(generator.article, range(-5, 150)),
            _make_conjoined_subject_article(150),
        ],
        "documents": [
            {
                "doc_id": k,
                "text": generator.text(1500),
                "lang": "en",
                "source": generator.maybe("web"),
                "n_chars": 0,
            }
            for k in range(25)
        ],
        "dictionary_entries": [
            {"entry_id": -k, **generator.term()} for k in range(150)
        ],
        "dictionary_edits": [
            {
                "edit_id": k,
                "edited_at": generator.moment(),
                "kind": generator.choice(["add", "remove", "remove", "Add"]),
            }
            | generator.term()
            for k in range(700)
        ],
        "watchlist": [{"watch_id": k, **generator.term()} for k in range(60)]
        + [{"watch_id": 60, "entity": "organization", "entry": "Elm Trust"}],
        "dictionary_files": [
            {"file_name": name, "xml_text": xml} for name, (_, xml) in XML_FILES.items()
        ],
        "gazetteer": [
            dict(zip(("phrase", "entity"), row.split("/")))
            for row in gazetteer_entries.split("|")
        ]
        + [{"phrase": None, "entity": "PERSON"}, {"phrase": "flood", "entity": None}],
        "lexicon": [
            {"form": form, "lemma": lemma, "pos": pos, "freq": int(freq)}
            for form, lemma, pos, freq in (
                row.split("/") for row in lexicon_entries.split()
            )
        ],
        "extraction_rules": [
            {
                "rule_id": k,
                "extractor": extractor,
                "args": args and [_make_rule_argument(arg) for arg in args],
            }
            for k, (extractor, args, _, _) in enumerate(RULES)
        ],
        "labelled_posts": [
            {
                "post_id": article["article_id"],
                "text": article["text"],
                "sentences": article["sentences"],
            }
            for article in map(generator.article, range(80))
        ],
    }


def write_edge_case_tables(folder, seed=7):
    """Write every table as ``<folder>/<name>.parquet``."""
    for name, rows in generate_edge_case_tables(seed).items():
        columns = {
            column: pa.array(
                [row[column] for row in rows], _COLUMN_TYPE_OVERRIDES.get(column)
            )
            for column in rows[0]
        }
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
