"""A small synthetic training set to bootstrap the PII tagger until a team has annotated its own data.

All names, numbers and keys are randomly generated; none come from real people.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caregrid.llm.frames import arrow_schema

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Templates for each kind of PII. [[ ]] delimits the span, and { | } lists alternatives. <9:3> expands to three random
# characters from _ALPHABETS["9"]; <w>, <W> and <U> expand to a random word in lower, title and upper case.
TEMPLATES = {
    "name": (
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Herr|Frau|Mme|Sra.} [[<W>{| <W>}]]",
        "{My|my|Her|her|His|his|Their|their} name is [[<W> <W>]]",
        "{Name:|Author:|Patient:|Attn:|Signed by|Written by|Sincerely,|Regards,} [[<W> {|<A:1>. }<W>]]",
    ),
    "address": (
        "{|at |lives at |Address: }[[<9:1>{|<9:1>|<9:2>|<9:3>} <W>{|| <W>} "
        "{Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Rd|Blvd}]]",
    ),
    "ssn": ("{||SSN |SSN: |social security number }[[<9:3>-<9:2>-<9:4>]]",),
    "telephone": (
        "{||call |Phone: |Tel. |fax }[[{(<9:3>) <9:3>-<9:4>|<9:3>-<9:3>-<9:4>|<9:3>.<9:3>.<9:4>|1-<9:3>-<9:3>-<9:4>}]]",
        "{Phone:|Tel.|Tel:|Mobile:|Telephone:|Fax:} [[{<9:3> <9:4> <9:4>|<9:3> <9:3> <9:4>|<9:5> <9:6>|<9:10>}]]",
    ),
    "mailbox": (
        "[[<w>{|.<w>|<9:2>} {[at]|(at)} <w>{ [dot] | (dot) |.}{com|org|net|edu}]]",
    ),
    "secret": (
        '{password|passwd|PASSWORD|token|secret|api_key|API_KEY}{=[[<value>]]| = "[[<value>]]"|: [[<value>]]}',
        "{Bearer [[<value>]]|[[AKIA<K:16>]]|[[AKIA<K:16>]]|[[AKIA<K:16>]]}",
    ),
}

# Hard negatives: text that resembles PII but should not be tagged, as it is harmless or handled by the regexes.
HARD_NEGATIVE_TEMPLATES = (
    "{version|Version|section|Figure|CC BY-NC|License, Version} <9:1>{|.<9:1>|.<9:2>.<9:1>}",
    "{in|since|page|Copyright|order|ISBN|} {<9:1>|<9:2>|<9:3>|<9:4>|<9:6>|<9:10>|<9:13>|<9:16>}{| <W>| <W> <W>| <w>}",
    "{<9:4>-<9:2>-<9:2>|<9:2>.<9:2>.<9:4>|<9:2>/<9:2>/<9:4>}",
    "{<9:2>:<9:2>|<9:4>-<9:4>|<9:2>-<9:2>-<9:4>|$<9:2>.<9:2>|<9:2>%}",
    "{<9:4> <9:4> <9:4> <9:4>|<9:4>-<9:4>-<9:4>-<9:4>}",
    "{<9:3>.<9:2>.<9:3>.<9:1>|<9:2>.<9:3>.<9:3>.<9:3>|<9:3>.<9:3>.<9:3>}",
    "{<w>.<9:2>@<w>.example.com|<w>@<w>.org|https://<w>.example.org/<w>|commit <f:40>|<w>=<9:2>|<w> = <w>|<w>: <W>}",
    "{the|a|this|no} {password|token|secret|name is|name|street|road|phone|author|patient|written by|call|dot} <w>",
    "{<U> <U> <U>|<U>|<A:20>|<U><!:2> <U><!:2>|<W> <W> <W>|(<w>)|[<w>]|{is|by|at} <W> <W>}",
    "{<w>|<W>} <!:1> {<w>|<W>} <!:1> {<w>|<W>}",
    "{<w>|<W>}<!:3> {<w>|<W>}<!:2> {<w>|<W>}<!:4> {<w>|<W>}<!:3> {<w>|<W>}<!:1>",
)

_ALPHABETS = {
    "!": "!#$%&*+,-./:;?^_|~",
    "9": string.digits,
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + "234567",
    "a": string.ascii_lowercase,
    "f": string.digits + "abcdef",
    "x": string.ascii_letters + string.digits,
}
_VALUE = "{<f:18>|<f:32>|<f:40>|<x:12>|<x:24>|<w><9:3>}"
_FILLERS = (
    *["{<w>|<w>|<w>|<w>|<W>|<W>|<U>|<A:1>|{the|of|and|to|a|in|is|at|by|her}}{||||.|,}"]
    * 4,
    "{<W>|<W>|<A:1><a:1>|<A:1>|{The|Of|And|To|In|Is|At|By|Her|This}}{|||.|,}",
    "{<W>|<A:1>}{.|.|,}",
    "<U>{|<!:2>}",
    "<w><!:3>",
    "<w>{.|.|,|<!:1>}<w>",
)


def generate_examples(spark: SparkSession, num_examples: int = 8000) -> DataFrame:
    """Generate ``num_examples`` deterministic rows of ``text`` with labelled ``spans``."""
    rng = random.Random(0)
    rows = [_generate_example(rng) for _ in range(num_examples)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(EXAMPLES_SCHEMA)), EXAMPLES_SCHEMA
    )


def _generate_example(rng: random.Random) -> dict:
    if rng.random() < 0.12:
        # Negative example: repeating a word must not cause the tagger to predict a span.
        return {
            "text": " ".join([_expand_template(rng.choice(_FILLERS[3:]), rng)] * 16),
            "spans": [],
        }
    kind = rng.choice(list(TEMPLATES)) if rng.random() < 0.5 else None
    prefix, suffix = (
        [rng.choice(_FILLERS)] * rng.choice((0, 1, 2, 3, 8)) for _ in range(2)
    )
    template = rng.choice(TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)) + (
        "{ <w>| <w>|.|,}" if kind == "name" and suffix else "{|||.|,}"
    )
    text = _expand_template(" ".join([*prefix, template, *suffix]), rng)
    spans = [(kind, text.index("[["), text.rindex("]]") - 2)] if kind else []
    return {"text": text.replace("[[", "").replace("]]", ""), "spans": spans}


def _expand_template(template: str, rng: random.Random) -> str:
    def generate_word(match: re.Match) -> str:
        letters = "".join(
            rng.choices(
                string.ascii_lowercase + "éüñ",
                k=rng.randint(1, rng.choice((6, 10, 18))),
            )
        )
        return {
            "w": letters,
            "W": rng.choice(string.ascii_uppercase) + letters,
            "U": letters.upper(),
        }[match[1]]

    text = template.replace("<value>", _VALUE)
    num_replacements = 1
    while num_replacements:
        text, num_replacements = re.subn(
            r"\{([^{}]*)\}", lambda match: rng.choice(match[1].split("|")), text
        )
    text = re.sub(
        r"<(.):(\d+)>",
        lambda match: "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2]))),
        text,
    )
    return re.sub("<([wWU])>", generate_word, text)
