"""Personal data by rules, and by weak supervision where rules don't reach.

Four patterns find e-mail addresses, IP addresses, card and phone numbers. For codes,
passwords and names of people, several labelers (shape patterns, a gazetteer, the context)
vote on every candidate. Expectation-maximisation works out how reliable each labeler is from
how they agree, and a logistic model per kind, trained on the outcome, gives the final spans.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from lakeops.llm.arrays import carried, text_slices, unpacked, with_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = regex.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = {
    "ip": regex.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": regex.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Words that announce a credential.
ANNOUNCING = ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "key",
              "credential", "bearer", "auth")
CODE = regex.compile(r"[A-Za-z0-9+/_=.-]*[0-9][A-Za-z0-9+/_=.-]*")
CODE_LENGTH = 12
CONTEXT = 20
RIDGE = 0.05
#: A value given for a credential, of any length and make-up.
ASSIGNED = regex.compile(r"(?i)\b(?:password|passwd|passphrase|pwd|passwort|secret|pin)\b"
                         r"[\"']?(?: is|\s?[:=])\s?[\"']?([^\s\"',;<>]{4,64})")
#: Words that follow "password:" or "password is" without being one.
ORDINARY = frozenset(("changed", "empty", "expired", "false", "hidden", "incorrect", "invalid",
                      "missing", "needed", "none", "null", "optional", "required", "reset",
                      "secret", "stored", "string", "true", "unknown", "wrong"))
#: Common given names.
GIVEN_NAMES = frozenset((
    "Alexander", "Alice", "Andrea", "Andrew", "Anna", "Anthony", "Antonio", "Barbara", "Carlos",
    "Carmen", "Catherine", "Charles", "Christine", "Claire", "Daniel", "David", "Elena",
    "Elizabeth", "Emily", "Emma", "Francesca", "Francisco", "George", "Hannah", "Isabel",
    "Jacques", "James", "Javier", "Jennifer", "Jessica", "John", "Joseph", "Juan", "Julia",
    "Karen", "Klaus", "Laura", "Linda", "Lisa", "Lucia", "Luis", "Manuel", "Maria", "Marie",
    "Mary", "Matthew", "Michael", "Miguel", "Monika", "Nancy", "Nicole", "Olivia", "Patricia",
    "Paul", "Peter", "Philippe", "Pierre", "Richard", "Robert", "Sabine", "Sandra", "Sarah",
    "Sophie", "Stefan", "Susan", "Thomas", "Ursula", "Victoria", "William", "Wolfgang"))
#: Two or three capitalised words in a row.
NAME = regex.compile(r"\b\p{Lu}\p{Ll}+(?: \p{Lu}[\p{Ll}.]*)?(?: \p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?)")
#: What stands before a person's name.
INTRODUCING = regex.compile(r"(?i)\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señora?|dear|"
                            r"name|contact|patient|customer|signed|regards)\b[.,:]?\s*$")
DIGIT = regex.compile("[0-9]")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    values = [ord(c) - 48 for c in reversed(number)]
    doubled = (2 * v - 9 * (v > 4) for v in values[1::2])
    return (sum(values[::2]) + sum(doubled)) % 10 == 0


def valid(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p) <= 255
                   for p in (part.lstrip("0") or "0" for part in match.split(".")))
    number = digits(match)
    if kind == "card":
        return 13 <= len(number) <= 19 and passes_luhn(number)
    return 9 <= len(number) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ sign; each starts at the first character it may."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four patterns: leftmost and apart within a kind, failing ones left out."""
    found = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        for kind, pattern in NUMBERS.items():
            found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def code_votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a code: 1 for a secret, 0 against, -1 for no opinion."""
    token, before = text[start:end], text[max(0, start - CONTEXT):start].lower()
    letters = sum(c.isalpha() for c in token)
    mixed_up = sum(a.isalpha() != b.isalpha() for a, b in zip(token, token[1:]))
    return (
        1 if len(token) >= 32 and regex.fullmatch("[0-9A-Fa-f]+", token) and letters else 0,
        1 if any(word in before for word in ANNOUNCING) else 0,
        1 if before.endswith(('= "', "= '", ': "', "=", ": ", "= ")) else -1,
        1 if mixed_up >= 6 else 0,
        0 if "." in token or "/" in token else -1,
    )


def code_features(text: str, start: int, end: int) -> tuple[int, ...]:
    """What the classifier of codes sees: size and make-up of the token, and its quotes."""
    token = text[start:end]
    share = len(digits(token)) / len(token)
    quoted = text[max(start - 1, 0):start] in ('"', "'") and text[end:end + 1] in ('"', "'")
    return (int(len(token) >= 16), int(len(token) >= 24), int(len(token) >= 32),
            int(share < 0.2), int(share > 0.8), int(quoted), int("." in token),
            int(any(w in text[max(0, start - CONTEXT):start].lower() for w in ANNOUNCING)))


def codes(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Code-like tokens of which no base span covers more than half."""
    if not DIGIT.search(text):
        return
    taken, passed = sorted((start, end) for _, start, end in base), 0
    for match in CODE.finditer(text):
        start, end = match.span()
        if end - start < CODE_LENGTH:
            continue
        while passed < len(taken) and taken[passed][1] <= start:
            passed += 1
        near = takewhile(lambda span: span[0] < end, islice(taken, passed, None))
        if not any(2 * (min(b, end) - max(a, start)) > end - start for a, b in near):
            yield start, end


def assigned_values(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Values that are given for a password or the like, shorter than a code."""
    for match in ASSIGNED.finditer(text):
        start, end = match.span(1)
        end = start + len(match[1].rstrip(".)!?")) if match[1].isalpha() else end
        if end - start < CODE_LENGTH or not DIGIT.search(text, start, end):
            yield start, end


def value_votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on an assigned value: its make-up, a word list and the sign before."""
    value, before = text[start:end], text[max(0, start - 3):start]
    plain = value.strip(".)!?")
    return (0 if plain.isalpha() and (plain.islower() or plain.istitle()) else 1,
            0 if plain.lower() in ORDINARY else 1,
            1 if ":" in before or "=" in before else 0)


def people(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Capitalised words in a row that hold a given name or are introduced as a name."""
    for match in NAME.finditer(text):
        start, end = match.span()
        first = match[0].split(" ", 1)[0]
        if INTRODUCING.fullmatch(first):
            start += len(first) + 1
        if sum(name_votes(text, start, end)[:2]):
            yield start, end


def name_votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a name: the gazetteer, the words before, and different words."""
    words = text[start:end].split(" ")
    return (int(words[0] in GIVEN_NAMES),
            int(bool(INTRODUCING.search(text[max(0, start - CONTEXT):start]))),
            int(1 < len(words) == len(set(words))))


class Kind(NamedTuple):
    """How spans of one kind are proposed, voted on and described to the classifier."""

    candidates: Callable
    votes: Callable
    features: Callable


#: Kinds that are found by votes, after the four patterns.
VOTED = {"secret": Kind(codes, code_votes, code_features),
         "password": Kind(assigned_values, value_votes, value_votes),
         "name": Kind(people, name_votes, name_votes)}


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern means a secret, by expectation-maximisation.

    Labelers are taken as independent given the truth, each with its own hit and false
    alarm rate; a majority vote starts the estimate.
    """
    yes, no = patterns == 1, patterns == 0
    truth = (yes.sum(axis=1) + 0.5) / (yes.sum(axis=1) + no.sum(axis=1) + 1)
    for _ in range(rounds):
        log_odds = np.log((truth @ counts + 1) / ((1 - truth) @ counts + 1))
        for weight, sign in ((truth * counts, 1), ((1 - truth) * counts, -1)):
            rate = (weight @ yes + 1) / (weight @ (yes | no) + 2)
            log_odds = log_odds + sign * (yes @ np.log(rate) + no @ np.log(1 - rate))
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray,
                 rounds: int = 30) -> np.ndarray:
    """Weights of a ridge logistic model, intercept first, by Newton's method."""
    x = np.column_stack((np.ones(len(x)), x))
    beta, ridge = np.zeros(x.shape[1]), RIDGE * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - RIDGE * beta
        beta = beta + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge, slope)
    return beta


def span_classifiers(texts: DataFrame) -> dict[str, np.ndarray]:
    """Train a classifier for each kind on every candidate of the corpus.

    Votes and features are a few yes-or-no values, so counts of their combinations, whose
    number doesn't grow with the corpus, hold all that training needs. Kinds without
    candidates have no classifier.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in text_slices(batches, "text"):
            for text in filter(None, batch.column("text").to_pylist()):
                base = base_spans(text)
                for name, kind in VOTED.items():
                    for span in kind.candidates(text, base):
                        seen[name, kind.votes(text, *span), kind.features(text, *span)] += 1
        names, votes, features = zip(*seen) if seen else ((), (), ())
        numbers = pa.list_(pa.int64())
        yield pa.RecordBatch.from_pydict({
            "kind": pa.array(names, pa.string()), "votes": pa.array([*map(list, votes)], numbers),
            "features": pa.array([*map(list, features)], numbers),
            "n": pa.array([*seen.values()], pa.int64())})

    found = (texts.select("text").mapInArrow(
                 count, "kind string, votes array<bigint>, features array<bigint>, n bigint")
             .groupBy("kind", "votes", "features").agg(F.sum("n").alias("n"))
             .orderBy("kind", "votes", "features").collect())
    classifiers = {}
    for name in VOTED:
        if rows := [r for r in found if r["kind"] == name]:
            votes, features, n = (np.array([r[c] for r in rows]) for c in ("votes", "features", "n"))
            classifiers[name] = fit_logistic(features, reliabilities(votes, n), n)
    return classifiers


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  carry: Sequence[str] = ()) -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: the id, ``text``, ``spans``, an array of (kind, start, end)
    in characters, end exclusive, by kind (email, ip, card, phone, secret, password, name) and start, and the
    columns named in ``carry``. Null and empty texts have no spans; repeated rows give equal results; an empty
    table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried(carry))
    classifiers = span_classifiers(texts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                spans = base + [
                    (name, *span) for name, beta in classifiers.items()
                    for span in VOTED[name].candidates(text or "", base)
                    if beta[0] + np.dot(beta[1:], VOTED[name].features(text, *span)) > 0]
                found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            yield with_columns(batch, ["id", "rest", "text"], spans=pa.array(found, pa.list_(
                pa.struct([("kind", pa.string()), ("start", pa.int64()),
                           ("end", pa.int64())]))))

    kind = docs.schema[id_col].dataType.simpleString()
    rest = texts.schema["rest"].dataType.simpleString()
    return unpacked(texts.mapInArrow(
        find, f"id {kind}, rest {rest}, text string, "
              "spans array<struct<kind:string,start:bigint,end:bigint>>"), id_col, carry)


def masked(text: str, spans: list) -> str:
    """The text with each span, or overlapping spans together, replaced by <KIND>."""
    out, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       carry: Sequence[str] = ()) -> DataFrame:
    """The id, ``masked_text`` and the columns named in ``carry`` of every row; null texts stay
    null."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield with_columns(batch, ["id", "rest"], masked_text=pa.array([
                masked(text, [(s["kind"], s["start"], s["end"]) for s in spans])
                if spans else text for text, spans in zip(
                    batch.column("text").to_pylist(), batch.column("spans").to_pylist())],
                pa.string()))

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried(carry))
    rest = texts.schema["rest"].dataType.simpleString()
    return unpacked(personal_data(texts, "id", "text", ["rest"]).mapInArrow(
        mask, f"id {kind}, rest {rest}, masked_text string"), id_col, carry)
