"""Licence detection by ordered signature rules.

A rule is a regular expression over lower-cased text with a keyword, a label and
a priority. Only rules whose keyword occurs in a text are tried on it. Where
detections overlap, one that lies inside another of higher priority, or inside a
longer one of the same priority, is suppressed: "gnu general public license v3"
says more than the "general public license" in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.llm.words import Words, word_slices

# Words are runs of digits, small letters and characters outside ASCII.
LICENSE_WORDS = np.zeros(256, bool)
LICENSE_WORDS[0x30:0x3A] = LICENSE_WORDS[0x61:0x7B] = LICENSE_WORDS[0x80:] = True
_WORD, _GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"

# Phrases whose every place is reported, also where a longer detection covers it.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# SPDX identifier: (words of which every form of the name contains one, how texts write the name).
# A space in these stands for any white space, such as a line break.
NAMES = {
    "0bsd": ("bsd", r"zero[- ]clause bsd|0bsd"),
    "afl-3.0": ("academic", r"academic free license(?:,? v(?:ersion)? ?\.?3(?:\.0)?)?"),
    "agpl-3.0": ("affero", r"(?:gnu )?affero general public license(?:,? v(?:ersion)? ?\.?3(?:\.0)?)?"),
    "apache-1.1": ("apache", r"apache (?:software )?license,? v(?:ersion)? ?\.?1\.1"),
    "apache-2.0": ("apache", r"apache (?:software )?license,? (?:v(?:ersion)? ?\.?)?2(?:\.0)?|apache[- ]2(?:\.0)?"),
    "artistic-2.0": ("artistic", r"artistic license(?: 2(?:\.0)?)?"),
    "blueoak-1.0.0": ("blue oak", r"blue oak model license(?: 1\.0\.0)?"),
    "bsd-2-clause": ("bsd", r"(?:bsd[- ]2[- ]clause|2[- ]clause bsd|simplified bsd|freebsd)(?: license)?"),
    "bsd-3-clause": ("bsd", r"(?:bsd[- ]3[- ]clause|3[- ]clause bsd|(?:new|modified|revised) bsd)(?: license)?"),
    "bsd-4-clause": ("bsd", r"(?:bsd[- ]4[- ]clause|4[- ]clause bsd|original bsd)(?: license)?"),
    "bsl-1.0": ("boost", r"boost software license(?:,? (?:v(?:ersion)? ?)?1\.0)?"),
    "busl-1.1": ("business source", r"business source license(?: 1\.1)?"),
    "cc0-1.0": ("cc0", r"cc0(?:[- ]1\.0)?(?: universal)?"),
    "cc-by-3.0": ("cc", r"cc[- ]by[- ]3\.0"),
    "cc-by-4.0": ("cc", r"cc[- ]by(?:[- ]4\.0)?"),
    "cc-by-nc-4.0": ("cc", r"cc[- ]by[- ]nc(?:[- ]4\.0)?"),
    "cc-by-nc-nd-4.0": ("cc", r"cc[- ]by[- ]nc[- ]nd(?:[- ]4\.0)?"),
    "cc-by-nc-sa-4.0": ("cc", r"cc[- ]by[- ]nc[- ]sa(?:[- ]4\.0)?"),
    "cc-by-nd-4.0": ("cc", r"cc[- ]by[- ]nd(?:[- ]4\.0)?"),
    "cc-by-sa-3.0": ("cc", r"cc[- ]by[- ]sa[- ]3\.0"),
    "cc-by-sa-4.0": ("cc", r"cc[- ]by[- ]sa(?:[- ]4\.0)?"),
    "cddl-1.0": ("common development", r"common development and distribution license(?: 1\.0)?"),
    "cecill-2.1": ("cecill", r"cecill(?: free software license)?(?:[- ]2\.1)?"),
    "cpal-1.0": ("common public attribution", r"common public attribution license(?: 1\.0)?"),
    "cpl-1.0": ("common public", r"common public license(?: 1\.0)?"),
    "ecl-2.0": ("educational", r"educational community license(?:,? v(?:ersion)? ?2\.0)?"),
    "epl-1.0": ("eclipse", r"eclipse public license(?:,?(?: -)? v(?:ersion)? ?)? ?1\.0"),
    "epl-2.0": ("eclipse", r"eclipse public license(?:,?(?: -)? v(?:ersion)? ?)?(?: ?2\.0)?"),
    "eupl-1.2": ("european union", r"european union public licen[cs]e(?:,? (?:v(?:ersion)?\.? ?)?1\.2)?"),
    "gfdl-1.3": ("free documentation", r"(?:gnu )?free documentation license(?:,? v(?:ersion)? ?1\.3)?"),
    "gpl-2.0": ("gpl|general public", r"(?:gnu )?(?:general public license|gpl),?[- ]?(?:v(?:ersion)? ?\.?)?2(?:\.0)?"),
    "gpl-3.0": ("gpl|general public", r"(?:gnu )?(?:general public license|gpl),?[- ]?(?:v(?:ersion)? ?\.?)?3(?:\.0)?"),
    "hpnd": ("historical permission", r"historical permission notice and disclaimer"),
    "isc": ("isc", r"isc license"),
    "lgpl-2.1": ("lgpl|lesser", r"(?:gnu )?(?:lesser general public license|lgpl),?[- ]?(?:v(?:ersion)? ?\.?)?2(?:\.1)?"),
    "lgpl-3.0": ("lgpl|lesser", r"(?:gnu )?(?:lesser general public license|lgpl),?[- ]?(?:v(?:ersion)? ?\.?)?3(?:\.0)?"),
    "lppl-1.3c": ("latex project", r"latex project public license(?: 1\.3c)?"),
    "mit": ("mit|expat", r"(?:the )?(?:mit|expat) licen[cs]e(?: \(mit\))?"),
    "mit-0": ("mit", r"mit[- ]0|mit no attribution"),
    "mpl-1.1": ("mozilla", r"mozilla public license,? (?:v(?:ersion)?\.? ?)?1\.1"),
    "mpl-2.0": ("mozilla", r"mozilla public license(?:,? (?:v(?:ersion)?\.? ?)?2\.0)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license"),
    "mulanpsl-2.0": ("mulan", r"mulan permissive software license(?:,? v(?:ersion)? ?2)?"),
    "ncsa": ("illinois", r"university of illinois/ncsa open source license"),
    "odbl-1.0": ("open database", r"open database license(?: v?1\.0)?"),
    "ofl-1.1": ("open font", r"(?:sil )?open font license(?:,? (?:v(?:ersion)? ?)?1\.1)?"),
    "openssl": ("openssl", r"openssl license"),
    "osl-3.0": ("open software", r"open software license(?:,? v(?:ersion)?\.? ?3\.0)?"),
    "postgresql": ("postgresql", r"postgresql license"),
    "psf-2.0": ("python", r"python software foundation license(?: v(?:ersion)? ?2)?"),
    "sspl-1.0": ("server side", r"server side public license(?:,? v(?:ersion)? ?1)?"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "upl-1.0": ("universal permissive", r"universal permissive license(?: v(?:ersion)? ?1\.0)?"),
    "vim": ("vim", r"vim license"),
    "w3c": ("w3c", r"w3c software(?: notice and)? license"),
    "wtfpl": ("wtfpl|do what", r"wtfpl|do what the fuck you want to public license"),
    "x11": ("x11", r"x11 license"),
    "zlib": ("zlib", r"zlib(?:/libpng)? license"),
    "zpl-2.1": ("zope", r"zope public license(?:,? v(?:ersion)? ?2\.1)?"),
}

# How a text refers to a licence: (keyword, pattern around its name or identifier, priority, how sure it is).
FORMS = {
    "tag": ("spdx", r"spdx-license-identifier:\s*{id}(?:-only|-or-later)?", 4, 0.99),
    "grant": ("under", r"(?:licen[cs]ed|released|distributed|available|published|provided)\s+under\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?(?:{name})", 3, 0.95),
    "field": ("licen", r"\blicen[cs]e\s*[:=]\s*[\"']?(?:{name}|{id})", 3, 0.9),
    "name": ("", r"(?:{name})", 2, 0.7),
}


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[tuple[bytes, ...], ...]  # one of each group must occur
    pattern: re.Pattern
    priority: int
    confidence: float
    phrase: bool = False


def _any_space(name: str) -> str:
    """``name`` with each space turned into white space of any kind and length.

    White space that matched isn't given back, so long runs of it are read once.
    """
    forms = {"[- ]": r"(?:-|\s++)", " ?": r"\s*+", " ": r"\s++"}
    return re.sub(r"\[- \]| \??", lambda m: forms[m[0]], name)


def license_rules() -> list[Rule]:
    """Every form of reference to every licence, and the phrases."""
    rules = []
    for label, (keyword, name) in NAMES.items():
        for form, pattern, priority, confidence in FORMS.values():
            own = tuple(k.encode() for k in keyword.split("|")) if "{name}" in pattern else ()
            own += (label.encode(),) if "{id}" in pattern else ()
            body = pattern.format(name=_any_space(name), id=re.escape(label)).encode()
            rules.append(Rule(label, (own, (form.encode(),)), re.compile(rb"(?<!" + _WORD + rb")(?:" + body + rb")(?!" + _WORD + rb")"),
                              priority, confidence))
    for phrase, label in PHRASES.items():
        parts = phrase.encode().split()
        rules.append(Rule(label, ((parts[0],), (parts[-1],)),
                          re.compile(rb"(?<!" + _WORD + rb")" + _GAP.join(parts) + rb"(?!" + _WORD + rb")"), 1, 0.5, True))
    return rules


def inside_stronger(starts: np.ndarray, ends: np.ndarray, priority: np.ndarray) -> np.ndarray:
    """Marks intervals inside one of higher priority, or inside a longer one of their own priority."""
    out = np.zeros(len(starts), bool)
    by_start = np.lexsort((-ends, starts))
    starts, ends, priority = starts[by_start], ends[by_start], priority[by_start]
    for level in np.unique(priority):
        own, higher = np.flatnonzero(priority == level), np.flatnonzero(priority > level)
        if len(higher):
            reach = np.concatenate([[-1], np.maximum.accumulate(ends[higher])])
            out[by_start[own]] |= reach[np.searchsorted(starts[higher], starts[own], "right")] >= ends[own]
        reach = np.maximum.accumulate(ends[own])
        same = np.zeros(len(own), bool)
        same[1:] = (starts[own][1:] == starts[own][:-1]) & (ends[own][1:] == ends[own][:-1])
        covered = np.zeros(len(own), bool)
        covered[1:] = reach[:-1] >= ends[own][1:]
        out[by_start[own]] |= covered & ~same
    return out


def scan_text(text: bytes, starts: np.ndarray, rules: list[Rule]) -> dict | None:
    """Detections in one lower-cased text whose words begin at ``starts``; None if no rule applies."""
    has: dict[bytes, bool] = {}
    spaced = b" ".join(text.split())  # keywords of several words may be broken over lines
    found = []
    for rule in rules:
        for group in rule.keywords:
            for word in group:
                if word not in has:
                    has[word] = word in spaced
            if not any(has[word] for word in group):
                break
        else:
            found += [(m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
    if not found:
        return None
    begin, end = np.array([f[0] for f in found]), np.array([f[1] for f in found])
    hidden = inside_stronger(begin, end, np.array([f[2].priority for f in found]))
    shown = [f[2] for f, h in zip(found, hidden) if not h]
    phrases = [(int(np.searchsorted(starts, f[0])), f[2].label) for f in found if f[2].phrase]
    return {"places": len(phrases), "first_word": min((p for p, _ in phrases), default=None),
            "last_word": max((p for p, _ in phrases), default=None), "phrase_labels": sorted({x for _, x in phrases}),
            "labels": sorted({r.label for r in shown} | {x for _, x in phrases}), "score": max(r.confidence for r in shown)}


def scan_licenses(text: Column) -> Column:
    """A struct for each text: what licences it refers to.

    words; places, first_word, last_word and phrase_labels of PHRASES (places count all of them, words count
    from 0; null without any); labels (of the detections that aren't suppressed, and of all phrases; sorted) and
    score, the confidence of the surest detection (0 without any). Null texts count as empty.
    """
    fields = "n_words long, places long, first_word long, last_word long, phrase_labels array<string>, labels array<string>, score double"
    nothing = {"places": 0, "first_word": None, "last_word": None, "phrase_labels": [], "labels": [], "score": 0.0}

    @F.arrow_udf(fields)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = license_rules()
        for texts in batches:
            rows = [{"n_words": int(words.bounds[i + 1] - words.bounds[i])} | (_scan_one(words, i, rules) or nothing)
                    for words in word_slices(texts, LICENSE_WORDS, lower=True) for i in range(words.texts)]
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                            ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]))
    return scan(text)


def _scan_one(words: Words, i: int, rules: list[Rule]) -> dict | None:
    at = words.offsets[i]
    return scan_text(words.data[at:words.offsets[i + 1]].tobytes(), words.starts[words.bounds[i]:words.bounds[i + 1]] - at, rules)
