"""The library's rules written the slow and obvious way, in plain Python, as something to compare the jobs with."""

import itertools
import re
from collections import Counter
from decimal import Decimal
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import regex

ENTITY_TYPES = (
    "PERSON",
    "LOCATION",
    "ORGANIZATION",
    "MONEY",
    "PERCENT",
    "DATE",
    "TIME",
)
NAMED_ENTITY_TYPES = ENTITY_TYPES[:3]
SUBJECT_RELATIONS = ("nsubj", "agent", "xsubj")
OBJECT_RELATIONS = ("dobj", "iobj", "nsubjpass")
DIGITS = frozenset("0123456789")

is_space = cache(lambda char: bool(regex.match(r"\p{White_Space}", char)))
is_word_char = cache(lambda char: bool(regex.match(r"[\p{L}\p{M}\p{N}_]", char)))


def find_sentence_spans(text):
    """The (begin, end) of each sentence."""
    text = text or ""
    cuts = [
        k
        for k, char in enumerate(text)
        if char == "\n" or (is_space(char) and k and text[k - 1] in ".!?")
    ]
    for begin, end in zip([0, *cuts], [*cuts, len(text)]):
        marks = [k for k in range(begin, end) if not is_space(text[k])]
        if marks:
            yield marks[0], marks[-1] + 1


def _find_token_end(text, at):
    def char(k):
        return text[k] if k < len(text) else " "

    if text.startswith(("http://", "https://"), at):
        return next(k for k in itertools.count(at) if is_space(char(k)))
    end = at + (text[at] in "@#")
    if not is_word_char(char(end)):
        return at + 1
    while (
        is_word_char(char(end))
        or (char(end) == "-" and is_word_char(char(end + 1)))
        or (char(end) in ".,:" and char(end - 1) in DIGITS and char(end + 1) in DIGITS)
    ):
        end += 1
    return end


def tokenize(text):
    """One list of tokens per sentence."""
    result = []
    for at, stop in find_sentence_spans(text):
        tokens = []
        while at < stop:
            end = at + 1 if is_space(text[at]) else _find_token_end(text, at)
            if not is_space(text[at]):
                tokens.append(
                    {
                        "i": len(tokens),
                        "word": text[at:end],
                        "begin_char": at,
                        "end_char": end,
                    }
                )
            at = end
        result.append(tokens)
    return result


def _find_greedy_spans(words, longest, type_of):
    first = 0
    while first < len(words):
        for last in range(min(first + longest, len(words)) - 1, first - 1, -1):
            if entity := type_of(tuple(words[first : last + 1])):
                yield first, last, entity
                first = last
                break
        first += 1


_FIGURE = r"[0-9][^ ]*"
_UNIT = "( (thousand|million|billion))?"
_NUMERIC_PATTERNS = {
    "MONEY": f"[$£€] {_FIGURE}{_UNIT}|{_FIGURE}{_UNIT} (dollars|euros|USD|EUR|GBP)",
    "PERCENT": f"{_FIGURE} (%|percent)",
    "TIME": r"\d?\d:\d\d( [ap]m)?|noon|midnight",
    "DATE": r"\d{4}-\d\d-\d\d|(mon|tues|wednes|thurs|fri|satur|sun|to|yester)day|tomorrow|"
    r"(january|february|march|april|may|june|july|august|september|october|november|december) \d\d?",
}


@cache
def _classify_numeric(words):
    return next(
        (
            name
            for name, shape in _NUMERIC_PATTERNS.items()
            if re.fullmatch(shape, " ".join(words), re.I | re.A)
        ),
        None,
    )


def find_numeric_spans(tokens):
    return list(
        _find_greedy_spans([token["word"] for token in tokens], 3, _classify_numeric)
    )


def group_token_runs(tokens, key):
    """The maximal stretches of tokens with the same true key, as pairs of the key and the tokens."""
    return [
        (label, list(members))
        for label, members in itertools.groupby(tokens, key)
        if label
    ]


def find_entity_runs(tokens, types):
    return group_token_runs(
        tokens or [], lambda token: token["ner"] if token["ner"] in types else None
    )


def join_words(tokens, separator=" "):
    return separator.join(token["word"] for token in tokens)


def infer_shallow_edges(tokens):
    groups = [
        members
        for _, members in group_token_runs(
            tokens, lambda t: t["pos"][:2] == "NN" or t["pos"] in ("PRP", "CD")
        )
    ]
    for verb in (token["i"] for token in tokens if token["pos"].startswith("VB")):
        sides = {
            "nsubj": [group for group in reversed(groups) if group[0]["i"] < verb],
            "dobj": [group for group in groups if group[0]["i"] > verb],
        }
        for reln, outward in sides.items():
            for previous, group in zip([None, *outward], outward):
                if previous:
                    left, right = (
                        (group, previous) if reln == "nsubj" else (previous, group)
                    )
                    if join_words(
                        tokens[left[-1]["i"] + 1 : right[0]["i"]]
                    ).lower() not in (",", "and"):
                        break
                yield {"gov": verb, "reln": reln, "dep": group[-1]["i"]}


class Annotator:
    def __init__(self, gazetteer, lexicon):
        self.phrases, self.readings = {}, {}
        for entity in NAMED_ENTITY_TYPES:
            for row in gazetteer:
                if row["entity"] == entity:
                    self.phrases.setdefault(
                        tuple(
                            t["word"] for one in tokenize(row["phrase"]) for t in one
                        ),
                        entity,
                    )
        self._longest = max(map(len, self.phrases), default=0)
        for row in sorted(
            lexicon, key=lambda row: (-row["freq"], row["lemma"], row["pos"])
        ):
            self.readings.setdefault(row["form"], (row["lemma"], row["pos"]))
        self.annotate = cache(self._annotate)

    def name_spans(self, tokens):
        return list(
            _find_greedy_spans(
                [token["word"] for token in tokens], self._longest, self.phrases.get
            )
        )

    def reading(self, word):
        lower = word.lower()
        if lower in self.readings:
            return self.readings[lower]
        if word.startswith(("http://", "https://")):
            return lower, "SYM"
        if word[0] in DIGITS:
            return lower, "CD"
        if regex.match(r"\p{Lu}", word) or (word[0] == "@" and len(word) > 1):
            return lower, "NNP"
        if not regex.match(r"\p{L}", word):
            return lower, "SYM"
        if len(lower) >= 4 and lower.endswith("s") and not lower.endswith("ss"):
            return (lower[:-3] + "y" if lower.endswith("ies") else lower[:-1]), "NNS"
        return lower, "NN"

    def _annotate(self, text):
        sentences = []
        for idx, tokens in enumerate(tokenize(text)):
            for token in tokens:
                (token["lemma"], token["pos"]), token["ner"] = (
                    self.reading(token["word"]),
                    "O",
                )
            for first, last, entity in find_numeric_spans(tokens) + self.name_spans(
                tokens
            ):
                for token in tokens[first : last + 1]:
                    token["ner"] = entity
            sentences.append(
                {
                    "idx": idx,
                    "tokens": tokens,
                    "edges": list(infer_shallow_edges(tokens)),
                }
            )
        return sentences


def flatten_tokens(sentences):
    return [token for sentence in sentences or [] for token in sentence["tokens"] or []]


def get_valid_edges(sentence):
    """The distinct sound edges as (gov, reln, dep)."""
    known = {token["i"] for token in sentence["tokens"] or []}
    listed = [
        (edge["gov"], edge["reln"], edge["dep"]) for edge in sentence["edges"] or []
    ]
    return sorted(
        {
            edge
            for edge in listed
            if edge[0] in known and edge[2] in known and edge[1] is not None
        }
    )


def _matches_condition(test, token):
    attribute, value = test.split(":", 1)
    if token[attribute] is None or value[0] != "/":
        return token[attribute] == value
    expression, _, quoted = value[1:-1].partition(r"\Q")
    return bool(re.fullmatch(expression + re.escape(quoted), token[attribute]))


def matches_token_test(test, token):
    """``test`` is written as in a pattern."""
    return all(_matches_condition(one, token) for one in re.split(";| & ", test) if one)


@cache
def _parse_graph_pattern(pattern):
    """A node is its test, its name and its relations, each a mode, an expression, a name and a node."""
    governors = []
    pieces = r"(?:([?!]?)>/(.*?)/(?:=(\w+))? )?(\(?)\{(.*?)\}(?:=(\w+))?(\)*)"
    for *relation, opens, test, name, closes in re.findall(pieces, pattern):
        node = (test, name, [])
        if governors:
            governors[-1][2].append((*relation, node))
        if opens or not governors:
            governors.append(node)
        del governors[len(governors) - len(closes) :]
    return governors[0]


def _make_null_bindings(edge_name, node):
    below = (_make_null_bindings(name, inner) for *_, name, inner in node[2])
    return {edge_name: None, node[1]: None} | {
        name: None for one in below for name in one
    }


def _find_bindings(node, token, tokens, edges):
    test, name, relations = node
    if not matches_token_test(test, token):
        return []
    options = []
    for mode, expression, edge_name, below in relations:
        fitting = [
            {edge_name: reln} | bound
            for gov, reln, dep in edges
            if gov == token["i"] and re.fullmatch(expression, reln)
            for bound in _find_bindings(below, tokens[dep], tokens, edges)
        ]
        otherwise = [_make_null_bindings(edge_name, below)] * (not fitting)
        options.append({"": fitting, "?": fitting + otherwise, "!": otherwise}[mode])
    choices = (
        [{name: token["word"]}, *choice] for choice in itertools.product(*options)
    )
    return [
        {
            key: next(one[key] for one in choice if key in one)
            for part in choice
            for key in part
        }
        for choice in choices
    ]


def find_graph_matches(pattern, sentences):
    """For each match a dict of ``match`` and the names in the pattern, in order of first appearance."""
    for sentence in sentences or []:
        tokens = sentence["tokens"] or []
        edges = get_valid_edges(sentence)
        for root in tokens:
            for bound in _find_bindings(
                _parse_graph_pattern(pattern), root, tokens, edges
            ):
                yield {"match": root["word"]} | {
                    name: value for name, value in bound.items() if name
                }


def extract_verb_triples(lemma, sentences):
    found = set()
    for subject, object_ in (("?", ""), ("", "?")):
        pattern = f"{{lemma:{lemma}}} {subject}>/{'|'.join(SUBJECT_RELATIONS)}/ {{}}=s {object_}>/{'|'.join(OBJECT_RELATIONS)}/ {{}}=o"
        found |= {
            (match["s"], match["o"], match["match"])
            for match in find_graph_matches(pattern, sentences)
        }
    return found


def find_token_matches(pattern, sentences):
    """For each match the tokens of the whole and of every group. Each token is a character of its own."""
    for sentence in sentences or []:
        tokens = sentence["tokens"] or []

        def fitting(test, tokens=tokens):
            return (
                "[!"
                + "".join(
                    chr(0x10000 + token["i"])
                    for token in tokens
                    if matches_token_test(test[1], token)
                )
                + "]"
            )

        compiled = re.compile(re.sub(r"\[(.*?)\]", fitting, pattern).replace(" ", ""))
        for match in compiled.finditer(
            "".join(chr(0x10000 + token["i"]) for token in tokens)
        ):
            if match[0]:
                yield [tokens[begin:end] for begin, end in match.regs]


def get_surface_text(text, tokens):
    return (
        text[max(tokens[0]["begin_char"], 0) : max(tokens[-1]["end_char"], 0)]
        if tokens
        else None
    )


def find_rule_matches(rule, text, sentences, dictionaries):
    """The result values of each match of a valid rule."""
    extractor, first, second = rule["extractor"], *(
        arg["val"] for arg in rule["args"][:2]
    )
    if text is None:
        return []
    if extractor == "entity":
        found = [
            run
            for _, run in find_entity_runs(flatten_tokens(sentences), [first.upper()])
        ]
        parts = (
            [run[:1] + run[1:][-1:] for run in found]
            if second == "true"
            else [[t] for run in found for t in run]
        )
        return [(join_words(tokens),) for tokens in parts]
    if extractor == "dictionary":
        entries = dictionaries[second][first.upper()]
        return [(entry,) for entry in entries if len(entries) == 1 or entry in text]
    if extractor == "token_pattern":
        return [
            tuple(get_surface_text(text, tokens) for tokens in groups)
            for groups in find_token_matches(first, sentences)
        ]
    if extractor == "relation_verb":
        return list(extract_verb_triples(first, sentences))
    names = ("subject", "object", "verb") if extractor == "relation_pattern" else None
    return [
        tuple(match[name] for name in names or match)
        for match in find_graph_matches(first, sentences)
    ]


def parse_amount(tokens):
    """The currency and the exact value, or None."""
    shape = r"([$£€])(\d{1,12}(?:\.\d\d?)?)(k|thousand|million|billion|)"
    if found := re.fullmatch(
        shape, join_words(tokens, "").lower().replace(",", ""), re.A
    ):
        return found[1], Decimal(found[2]).scaleb(
            {"": 0, "k": 3, "thousand": 3, "million": 6, "billion": 9}[found[3]]
        )
    return None


def extract_entity_actions(sentence):
    """Each (subject, verb token, object, negated) between mentions; a mention is (entity, name)."""
    holder = {
        t["i"]: (entity, join_words(run))
        for entity, run in find_entity_runs(sentence["tokens"], NAMED_ENTITY_TYPES)
        for t in run
    }
    edges = get_valid_edges(sentence)
    for (gov, acts, subject), (other, undergoes, object_) in itertools.product(
        edges, edges
    ):
        if (
            gov == other
            and acts in SUBJECT_RELATIONS
            and undergoes in OBJECT_RELATIONS
            and subject in holder
            and object_ in holder
        ):
            negated = any(edge[:2] == (gov, "neg") for edge in edges)
            yield holder[subject], sentence["tokens"][gov], holder[object_], negated


def filter_valid_entries(rows):
    """Dictionary rows that count, with the entity in upper case."""
    typed = [row | {"entity": (row["entity"] or "").upper()} for row in rows]
    return [row for row in typed if row["entry"] and row["entity"] in ENTITY_TYPES]


def sort_valid_edits(edits):
    return sorted(
        filter_valid_entries(edits),
        key=lambda edit: (edit["edited_at"], edit["edit_id"]),
    )


def apply_dictionary_edits(entries, edits):
    """Per type the list of (entry, entry_id, edit_id) after the edits, and the ids of the edits that had an effect."""
    lists = {entity: [] for entity in ENTITY_TYPES}
    applied = set()
    for row in sorted(filter_valid_entries(entries), key=lambda row: row["entry_id"]):
        lists[row["entity"]].append((row["entry"], row["entry_id"], None))
    for edit in sort_valid_edits(edits):
        listed = lists[edit["entity"]]
        if edit["kind"] == "add":
            listed.append((edit["entry"], None, edit["edit_id"]))
            applied.add(edit["edit_id"])
        elif edit["kind"] == "remove" and (
            equal := [one for one in listed if one[0] == edit["entry"]]
        ):
            listed.remove(equal[0])
            applied.add(edit["edit_id"])
    return lists, applied


def find_live_matches(posts, entries, edits):
    """Each post with the terms that it contains and that were listed when it was received."""
    counts = Counter(
        (row["entity"], row["entry"]) for row in filter_valid_entries(entries)
    )
    waiting = sort_valid_edits(edits)
    for post in sorted(posts, key=lambda post: post["received_at"]):
        while waiting and waiting[0]["edited_at"] <= post["received_at"]:
            edit = waiting.pop(0)
            term = edit["entity"], edit["entry"]
            counts[term] = max(
                counts[term] + {"add": 1, "remove": -1}.get(edit["kind"], 0), 0
            )
        for term, count in counts.items():
            if count and term[1] in (post["text"] or ""):
                yield post["post_id"], post["received_at"], *term


def parse_xml_dictionary(xml_text):
    """The entries of a dictionary file by type, or None if it is rejected."""

    def text_of(node):
        is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(text_of, node.childNodes))

    try:
        elements = minidom.parseString(xml_text or "").getElementsByTagName("*")
    except ExpatError:
        return None
    if any(
        one.tagName.lower() == "entity" and not one.hasAttribute("id")
        for one in elements
    ):
        return None
    lists = {entity: [] for entity in ENTITY_TYPES}
    for one in elements:
        if (
            one.tagName.lower() == "entry"
            and one.parentNode.nodeName.lower() == "entity"
        ):
            entry = re.sub(r"\A[\0- ]+|[\0- ]+\Z", "", text_of(one))
            lists.get(one.parentNode.getAttribute("id").upper(), []).extend(
                [entry] if entry else []
            )
    return lists
