"""Toxicity scores from a weighted finite-state grammar over clauses.

A clause is read as a string of symbols - insult, threat, target, negation,
reported speech, other - by a lexicon of word stems.  Three small transducers
then run over it one after the other: one marks what a negation covers, one
marks what is only reported, and one marks whether somebody is addressed.  A
clause weighs what its strongest insult or threat weighs after these marks,
and the weights of all clauses give the score of the text.

The lexicon covers English, French, German and Spanish.  Further stems of
insults are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.text import fold, labelled_sample, read_documents

#: Labelled documents that stems are learned from, at most.
TRAIN_ROWS = 5_000
#: Score from which a document counts as toxic.
TOXIC = 0.7

# The lexicon in English, French, German and Spanish.  One table serves all
# texts, so a text needs no language and may mix several.
#: Stems of common insults and their weight.
INSULTS = dict.fromkeys([
    "idiot", "imbecile", "moron", "scum", "stupid", "worthless",
    "abruti", "connard", "crétin", "imbécile",
    "abschaum", "arschloch", "dummkopf", "trottel",
    "estúpid", "gilipollas", "imbécil"], 4.0)
#: Stems of verbs that threaten when somebody is their target.
THREATS = dict.fromkeys([
    "destroy", "hurt", "kill", "murder", "strangle",
    "assassiner", "détruir", "étrangler", "tuer",
    "ermorde", "erwürge", "töte", "umbring", "vernichte",
    "asesinar", "destruir", "estrangular", "matar"], 4.0)
#: Words for somebody who is addressed or meant.
TARGETS = set(
    "you your yourself him her them he she they "
    "tu toi te vous ton ta votre lui eux il elle ils elles "
    "du dich dir dein deine ihr euch ihn ihm ihnen er sie "
    "tú ti usted ustedes vosotros tus él ella ellos ellas".split())
NEGATIONS = set(
    "not no never nobody isn't aren't don't won't cannot "
    "pas jamais aucun aucune personne "
    "nicht kein keine keinen nie niemals niemand "
    "nunca jamás ningún ninguna nadie".split())
#: Verbs that open reported speech.
REPORTS = set(
    "said says called calls wrote writes quoted claimed reported "
    "dit disait écrit appelé affirme prétend "
    "sagte sagt schrieb schreibt nannte nennt behauptet "
    "dijo dice escribió escribe llamó llama afirma".split())

#: Letters of a stem, at most.
LONGEST_STEM = 16

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITYNRO"
#: Words after a negation that it still covers.
NEGATION_REACH = 3
#: What is left of a weight inside a negation or reported speech, and what it
#: gains when somebody is addressed.
NEGATED, REPORTED, ADDRESSED = 0.25, 0.4, 1.25

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


def read_symbols(words: Iterable[str], insults: dict[str, float],
                 threats: dict[str, float]) -> list[tuple[str, float]]:
    """Lexicon transducer: every word of a clause as a symbol with its weight."""
    out = []
    for word in words:
        if word in TARGETS:
            out.append((TARGET, 0.0))
        elif word in NEGATIONS:
            out.append((NEGATION, 0.0))
        elif word in REPORTS:
            out.append((REPORT, 0.0))
        else:
            stems = [word[:n] for n in range(min(len(word), LONGEST_STEM), 2, -1)]
            insult = max((insults.get(s, 0.0) for s in stems), default=0.0)
            threat = max((threats.get(s, 0.0) for s in stems), default=0.0)
            out.append((INSULT, insult) if insult else (THREAT, threat) if threat
                       else (OTHER, 0.0))
    return out


def negate(symbols: Iterable[tuple[str, float]]) -> Iterator[tuple[str, float]]:
    """Weaken what stands within reach of a negation.  State: words still covered."""
    left = 0
    for symbol, weight in symbols:
        yield symbol, weight * (NEGATED if left else 1.0)
        left = NEGATION_REACH if symbol == NEGATION else max(0, left - 1)


def report(symbols: Iterable[tuple[str, float]]) -> Iterator[tuple[str, float]]:
    """Weaken what follows a verb of saying.  State: whether one has been read."""
    inside = False
    for symbol, weight in symbols:
        yield symbol, weight * (REPORTED if inside else 1.0)
        inside = inside or symbol == REPORT


def address(symbols: Iterable[tuple[str, float]]) -> float:
    """Weight of the clause.  State: strongest insult and threat, target seen."""
    insult = threat = 0.0
    aimed = False
    for symbol, weight in symbols:
        insult = max(insult, weight) if symbol == INSULT else insult
        threat = max(threat, weight) if symbol == THREAT else threat
        aimed = aimed or symbol == TARGET
    return max(insult, threat) * ADDRESSED if aimed else insult


def clause_weight(clause: str, insults: dict[str, float],
                  threats: dict[str, float] = THREATS) -> float:
    """Weight of one lower-case clause through the whole grammar."""
    return address(report(negate(read_symbols(_WORD.findall(clause), insults, threats))))


def text_weight(text: str, index: ahocorasick.Automaton, insults: dict[str, float],
                threats: dict[str, float] = THREATS) -> float:
    """Sum of the clause weights of a whole text.

    An Aho-Corasick scan over the text finds the clauses that hold a stem at
    the start of a word; all others weigh nothing.
    """
    text = text.lower()
    total, done = 0.0, 0
    for end, length in index.iter(text):
        start = end - length + 1
        if start < done or start and text[start - 1].isalpha():
            continue
        first = max(text.rfind(mark, done, start) for mark in ".!?;:\n") + 1
        stop = _CLAUSE_END.search(text, end)
        done = stop.start() if stop else len(text)
        total += clause_weight(text[max(first, 0):done], insults, threats)
    return total


def score_of(weight: float) -> float:
    """0 for no toxic clause; a plain insult of weight 4 gives 0.74."""
    return 1.0 - math.exp(-weight / 3.0)


def stems_of(words: Iterable[str]) -> set[str]:
    """The beginnings of the words, from 3 to 9 letters."""
    return {word[:n] for word in words for n in range(3, min(len(word), 9) + 1)}


def learn_stems(words_of: list[tuple[set[str], bool]]) -> dict[str, float]:
    """Stems that mark toxic documents, with their log-odds as weights (2 to 6).

    ``words_of`` has the distinct words of each document and its label.  Stems
    are taken one by one: always the one that chance explains worst among the
    toxic documents that hold no stem yet, until chance could produce the best
    one.  Then the stems that a twentieth of all toxic documents share, and no
    clean one has, are added.
    """
    clean: Counter[str] = Counter()
    toxic = [stems_of(words) for words, label in words_of if label]
    for words, label in words_of:
        if not label:
            clean.update(stems_of(words))
    n_clean = len(words_of) - len(toxic)
    common = Counter(stem for doc in toxic for stem in doc)

    def surprise(found: int, among: int, stem: str) -> float:
        """Chernoff bound, in nats, for so many toxic among all that hold the stem."""
        total, rate = found + clean[stem], among / (among + n_clean + 1)
        share = min(found / total, 1 - 1e-9)
        if share <= rate:
            return 0.0
        return total * (share * math.log(share / rate)
                        + (1 - share) * math.log((1 - share) / (1 - rate)))

    chosen: list[str] = []
    left = toxic
    while left:
        found = Counter(stem for doc in left for stem in doc)
        best, stem = max((round(surprise(n, len(left), s), 6), len(s), s)
                         for s, n in found.items() if n > 1 or len(found) == 1)[::2] \
            if any(n > 1 for n in found.values()) else (0.0, "")
        if best < math.log(20 * (len(found) + 1)):
            break
        chosen.append(stem)
        left = [doc for doc in left if stem not in doc]
    often = {s for s, n in common.items() if n >= max(5, len(toxic) / 20) and s not in clean}
    # Of the stems that the same documents hold, the longest says most.
    longest = {s for s in often if not any(common[t] >= 0.98 * common[s] for t in often
                                           if len(t) > len(s) and t.startswith(s))}
    chosen += [s for s in longest if not any(s[:n] in longest for n in range(3, len(s)))]
    return {s: min(6.0, max(2.0, math.log(
        (common[s] + 0.5) / (len(toxic) + 1) * (n_clean + 1) / (clean[s] + 0.5)))) for s in chosen}


def train(docs: DataFrame, labels: DataFrame, usable: Column,
          limit: int = TRAIN_ROWS) -> dict[str, float]:
    """Insult stems from at most ``limit`` labelled documents for which
    ``usable`` (a condition on ``doc_id``) holds, with the given ones."""
    sample = labelled_sample(docs, labels.where(usable), "toxic", limit)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    found = sample.select("label", words.alias("words")).toArrow()
    learned = learn_stems([(set(words), label > 0) for label, words in
                           zip(found["label"].to_pylist(), found["words"].to_pylist())])
    return INSULTS | learned


def score(docs: DataFrame, insults: dict[str, float], keep: list[str],
          out: str = "score") -> DataFrame:
    """``keep`` and the toxicity of ``text``, 0 to 1; null and empty texts get 0."""
    kept = docs.select(*keep, F.col("text").alias("_text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for stem in insults | THREATS:
            index.add_word(stem)
        index.make_automaton()
        for batch in batches:
            value = [score_of(text_weight(text.as_py() or "", index, insults))
                     for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(value, pa.float64())],
                                             [*batch.schema.names[:-1], out])

    schema = kept.drop("_text").schema.add(out, "double")
    return kept.mapInArrow(rows, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A third of the documents (fold 1 of 3 by id) is held out of training.
    ``predicted`` is 1 from a score of 0.7.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    insults = train(docs, labels, fold("doc_id", 3) != 1)
    held = docs.select("doc_id", "text", F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
                       .alias("held_out"))
    return (score(held, insults, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
