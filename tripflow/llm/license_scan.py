"""Detect licences in texts by ordered signature rules.

A rule is a regular expression with a priority, a confidence and a keyword that
any match must contain.  A rule's expression runs only on texts that hold its
keyword.  A space in a rule stands for any white space, also for a line break with
the comment mark of the next line.  Where detections overlap, one that lies inside another of higher
priority, or of the same priority and greater length, is suppressed: "GNU
Lesser General Public License" is not also a "General Public License".

Apart from the rules, fixed phrases are looked up word by word; their labels are
always reported.  Everything is built-in column functions.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.spans import match_spans

#: Words are runs of ASCII letters, digits and any characters beyond ASCII.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Label, keyword that any mention holds, and how the licence is named in lower-case text.
LICENSES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("mit", "mit licen", r"\bmit licen[cs]e"),
    ("isc", "isc licen", r"\bisc licen[cs]e"),
    ("bsd", "bsd", r"(?:(?:new|simplified|modified|[0-4][- ]clause) )?bsd(?:[- ][0-4][- ]clause)? licen[cs]e"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("cpl", "common public", r"common public licen[cs]e"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("osl", "open software", r"open software licen[cs]e"),
    ("afl", "academic free", r"academic free licen[cs]e"),
    ("artistic", "artistic licen", r"artistic licen[cs]e"),
    ("boost", "boost", r"boost software licen[cs]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e"),
    ("unlicense", "unlicense", r"\bthe unlicense\b"),
    ("wtfpl", "what the", r"do what the f\S+ you want to public licen[cs]e"),
    ("psf", "python", r"python(?: software foundation)? licen[cs]e"),
    ("php", "php licen", r"\bphp licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "open database", r"open (?:data commons open )?database licen[cs]e"),
    ("odc-by", "data commons", r"open data commons attribution licen[cs]e"),
    ("pddl", "public domain", r"public domain dedication and licen[cs]e"),
    ("cc0", "cc0", r"\bcc0\b"),
    ("cc-by-nc-nd", "cc by nc nd", r"\bcc[- ]by[- ]nc[- ]nd\b"),
    ("cc-by-nc-sa", "cc by nc sa", r"\bcc[- ]by[- ]nc[- ]sa\b"),
    ("cc-by-nc", "cc by nc", r"\bcc[- ]by[- ]nc\b"),
    ("cc-by-nd", "cc by nd", r"\bcc[- ]by[- ]nd\b"),
    ("cc-by-sa", "cc by sa", r"\bcc[- ]by[- ]sa\b"),
    ("cc-by", "cc by", r"\bcc[- ]by\b"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[cs]e"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e"),
    ("bsl", "business source", r"business source licen[cs]e"),
    ("sspl", "server side", r"server side public licen[cs]e"),
    ("elastic", "elastic licen", r"elastic licen[cs]e"),
    ("cecill", "cecill", r"\bcecill(?:-[bc])?\b"),
    ("mulan", "mulan", r"mulan (?:permissive|public) (?:software )?licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
)
#: How texts refer to a licence: form, confidence.  Earlier forms have priority.
FORMS = (
    (r"spdx-licen[cs]e-identifier:\s*{name}", 1.0),
    (r"(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{name}"
     r"(?:,? ?(?:version|v\.?) ?[0-9](?:\.[0-9]+)*| [0-9]\.[0-9])?", 0.95),
    (r"{name},? ?(?:(?:version|v\.?) ?)?[0-9](?:\.[0-9]+)*", 0.9),
    (r"(?:subject to|governed by|covered by|see|under) (?:the )?(?:terms of (?:the )?)?{name}", 0.85),
    (r"{name}", 0.7),
)
#: Signatures that name no licence, or name it by an identifier, an address or its own wording.
SIGNATURES = (
    ("public-domain", "public domain", r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain", 0.9),
    ("mit", "free of charge", r"permission is hereby granted, free of charge, to any person obtaining a copy", 1.0),
    ("isc", "permission to use", r"permission to use, copy, modify, and/or distribute this software for any purpose", 1.0),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms", 0.95),
    ("apache", "apache.org", r"apache\.org/licenses/license-2\.0", 1.0),
    ("gpl", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?gpl", 1.0),
    ("lgpl", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?lgpl", 1.0),
    ("agpl", "gnu.org", r"gnu\.org/licenses/agpl", 1.0),
    ("mpl", "mozilla.org", r"mozilla\.org/(?:en-us/)?mpl", 1.0),
    ("cc0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero", 1.0),
    ("cc-by", "creativecommons.org", r"creativecommons\.org/licenses/by/", 1.0),
    ("cc-by-sa", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/", 1.0),
    ("cc-by-nc", "creativecommons.org", r"creativecommons\.org/licenses/by-nc/", 1.0),
    ("cc-by-nd", "creativecommons.org", r"creativecommons\.org/licenses/by-nd/", 1.0),
    ("apache", "spdx", r"spdx-license-identifier:\s*apache-", 1.0),
    ("mit", "spdx", r"spdx-license-identifier:\s*mit\b", 1.0),
    ("bsd", "spdx", r"spdx-license-identifier:\s*bsd-", 1.0),
    ("gpl", "spdx", r"spdx-license-identifier:\s*gpl-", 1.0),
    ("lgpl", "spdx", r"spdx-license-identifier:\s*lgpl-", 1.0),
    ("agpl", "spdx", r"spdx-license-identifier:\s*agpl-", 1.0),
    ("mpl", "spdx", r"spdx-license-identifier:\s*mpl-", 1.0),
)
#: Abbreviations, versions, names without the word "licence", and wordings of the licence texts.
WORDINGS = (
    ("gpl", "gnu gpl", r"\bgnu gpl\b"),
    ("gpl", "gpl", r"\bgpl[- ]?v?[1-3](?:\.[0-9])?\b\+?"),
    ("gpl", "gpl", r"\bgpl,? (?:version|v\.?) ?[1-3]\b"),
    ("gpl", "gpl", r"\bgpl[- ](?:licen[cs]ed?|compatible)\b"),
    ("gpl", "gpl", r"\bunder (?:the )?(?:terms of (?:the )?)?gpl\b"),
    ("gpl", "gnu public", r"\bgnu public licen[cs]e"),
    ("lgpl", "gnu lgpl", r"\bgnu lgpl\b"),
    ("lgpl", "lgpl", r"\blgpl[- ]?v?[2-3](?:\.[0-9])?\b\+?"),
    ("lgpl", "lgpl", r"\blgpl,? (?:version|v\.?) ?[2-3]\b"),
    ("lgpl", "lgpl", r"\blgpl[- ]licen[cs]ed?\b"),
    ("lgpl", "lgpl", r"\bunder (?:the )?(?:terms of (?:the )?)?lgpl\b"),
    ("lgpl", "library general", r"\b(?:gnu )?library general public licen[cs]e"),
    ("agpl", "gnu agpl", r"\bgnu agpl\b"),
    ("agpl", "agpl", r"\bagpl[- ]?v?[1-3](?:\.[0-9])?\b\+?"),
    ("agpl", "agpl", r"\bagpl,? (?:version|v\.?) ?[1-3]\b"),
    ("agpl", "agpl", r"\bagpl[- ]licen[cs]ed?\b"),
    ("agpl", "agpl", r"\bunder (?:the )?(?:terms of (?:the )?)?agpl\b"),
    ("gfdl", "gfdl", r"\b(?:gnu )?gfdl\b"),
    ("gfdl", "gnu fdl", r"\bgnu fdl\b"),
    ("apache", "apache", r"\bapache[- ]?v?2(?:\.0)?\b"),
    ("apache", "apache", r"\bapache,? (?:version|v\.?) ?[12](?:\.[01])?\b"),
    ("apache", "apache", r"\bapache[- ]licen[cs]ed\b"),
    ("apache", "asl", r"\basl[- ]?2(?:\.0)?\b"),
    ("apache", "contributor license agreements", r"\blicensed to the apache software foundation\b.{0,80}contributor license agreements"),
    ("mit", "mit licen", r"\bmit[- ]licen[cs]ed\b"),
    ("mit", "mit", r"\blicen[cs]ed? ?[:=] ?[\"']?mit\b"),
    ("mit", " mit", r"\b(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?mit\b"),
    ("mit", "expat", r"\bexpat licen[cs]e"),
    ("mit", "x11", r"\bx11 licen[cs]e"),
    ("mit", "substantial portions", r"shall be included in all copies or substantial portions of the software"),
    ("isc", "isc licen", r"\bisc[- ]licen[cs]ed\b"),
    ("isc", "copyright notice and this permission notice appear", r"provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "bsd", r"\bbsd[- ]licen[cs]ed\b"),
    ("bsd", "bsd", r"\bbsd[- ](?:style|like|type)\b"),
    ("bsd", "bsd", r"\bbsd[- ][0-4][- ]clause\b"),
    ("bsd", "clause bsd", r"\b(?:[0-4]|two|three|four)[- ]clause bsd\b"),
    ("bsd", "bsd", r"\b(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?bsd\b"),
    ("bsd", "endorse or promote", r"may be used to endorse or promote products derived from this software"),
    ("bsd", "must retain the above", r"redistributions of source code must retain the above copyright notice"),
    ("mpl", "mpl", r"\bmpl[- ]?v?[12](?:\.[01])?\b"),
    ("mpl", "mpl", r"\bmpl[- ]licen[cs]ed?\b"),
    ("epl", "epl", r"\bepl[- ]?v?[12]\.0\b"),
    ("cddl", "cddl", r"\bcddl\b"),
    ("eupl", "eupl", r"\beupl\b"),
    ("osl", "osl", r"\bosl[- ]?v?[123]\.[01]\b"),
    ("afl", "afl", r"\bafl[- ]?v?[123]\.[01]\b"),
    ("artistic", "artistic", r"\bartistic[- ]2\.0\b"),
    ("artistic", "same terms as perl", r"\bunder the same terms as perl\b"),
    ("boost", "bsl-1.0", r"\bbsl-1\.0\b"),
    ("zlib", "in no event will the authors", r"provided 'as-is', without any express or implied warranty\. in no event will the authors"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense.org", r"\bunlicense\.org\b"),
    ("wtfpl", "wtfpl", r"\bwtfpl\b"),
    ("ofl", "ofl", r"\b(?:sil )?ofl[- ,]?(?:v|version )?1\.[01]\b"),
    ("ofl", "scripts.sil.org/ofl", r"scripts\.sil\.org/ofl"),
    ("odbl", "odbl", r"\bodbl\b"),
    ("odc-by", "odc-by", r"\bodc-by\b"),
    ("pddl", "pddl", r"\bpddl\b"),
    ("ms-pl", "ms-pl", r"\bms-pl\b"),
    ("ms-rl", "ms-rl", r"\bms-rl\b"),
    ("sspl", "sspl", r"\bsspl\b"),
    ("cc0", "creative commons zero", r"\bcreative commons zero\b"),
    ("cc0", "cc zero", r"\bcc zero\b"),
    ("cc-by", "creative commons", r"\bcreative commons[- ,:]{1,2}attribution\b"),
    ("cc-by-sa", "creative commons", r"\bcreative commons[- ,:]{1,2}attribution[- ]{1,3}share[- ]?alike\b"),
    ("cc-by-nd", "creative commons", r"\bcreative commons[- ,:]{1,2}attribution[- ]{1,3}no[- ]?deriv(?:ative)?(?:s| works)?\b"),
    ("cc-by-nc", "creative commons", r"\bcreative commons[- ,:]{1,2}attribution[- ]{1,3}non[- ]?commercial\b"),
    ("cc-by-nc-sa", "creative commons", r"\bcreative commons[- ,:]{1,2}attribution[- ]{1,3}non[- ]?commercial[- ]{1,3}share[- ]?alike\b"),
    ("cc-by-nc-nd", "creative commons", r"\bcreative commons[- ,:]{1,2}attribution[- ]{1,3}non[- ]?commercial[- ]{1,3}no[- ]?deriv(?:ative)?(?:s| works)?\b"),
    ("cc-by-nc-sa", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nc-nd", "creativecommons.org", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("creative-commons", "creative commons", r"\bcreative commons licen[cs]e"),
    ("mit", "opensource.org", r"opensource\.org/licenses?/mit\b"),
    ("bsd", "opensource.org", r"opensource\.org/licenses?/bsd-"),
    ("isc", "opensource.org", r"opensource\.org/licenses?/isc\b"),
    ("boost", "boost.org", r"boost\.org/license_1_0\.txt"),
    ("gfdl", "gnu.org", r"gnu\.org/(?:licenses|copyleft)/fdl"),
    ("public-domain", "public domain", r"\b(?:in|into|to) the public domain\b"),
    ("public-domain", "public domain", r"\bpublic domain (?:dedication|mark|work|software)\b"),
)
#: What any text that a rule can match holds in some form.
HINT = (
    r"licen[cs]e|\b(?:cc[- ]by|cc0|cc zero|cecill|public domain|free of charge|permission to use|permission notice|redistribution and use"
    r"|apache|gnu\.org|mozilla\.org|creativecommons\.org|creative commons|boost\.org|sil\.org"
    r"|(?:gnu fdl|gfdl|[al]?gpl|bsd|mpl|epl|cddl|eupl|osl|afl|asl|ofl|odbl|odc-by|pddl|ms-[pr]l|sspl|wtfpl|bsl-1|artistic)(?:v?[0-9]|\b)"
    r"|terms as perl|under (?:the )?(?:terms of (?:the )?)?mit\b|substantial portions|endorse or promote|source code must retain"
    r"|in no event will the authors|altered source versions)"
)
#: White space, with the comment mark of the next line.
GAP = r"(?:\s+(?:(?:[*#;>]+|//+|--+)\s+)?)"


def spaced(pattern: str) -> str:
    """The pattern with any white space where it has a space."""
    return re.sub(r"\[- \]|\[[^]]*\]| ", lambda m: {" ": GAP, "[- ]": rf"(?:-\s*|{GAP})"}.get(m[0], m[0].replace(" ", r"\s")), pattern)


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keyword: str
    pattern: str
    confidence: float


def license_rules() -> list[Rule]:
    """Signatures first, then every form of every licence, then other wordings; specific names before those they contain."""
    rows = [(label, keyword, pattern, sure) for label, keyword, pattern, sure in SIGNATURES]
    rows += [(label, keyword, form.format(name=name), sure) for form, sure in FORMS for label, keyword, name in LICENSES]
    rows += [(*wording, 0.8) for wording in WORDINGS]
    return [Rule(n, label, keyword.replace("-", " "), spaced(pattern), sure) for n, (label, keyword, pattern, sure) in enumerate(rows)]


def _phrase_places(words: Column, phrase: str) -> Column:
    """Indexes at which the phrase's words stand one after another."""
    parts = phrase.split(" ")

    def here(word: Column, place: Column) -> Column:
        match = word == parts[0]
        for ahead, part in enumerate(parts[1:], 1):
            match = match & F.coalesce(F.get(words, place + ahead) == part, F.lit(False))
        return F.when(match, place).otherwise(-1)

    return F.filter(F.transform(words, here), lambda place: place >= 0)


RULE = "array<struct<priority:int,label:string,keyword:string,pattern:string,confidence:double>>"
FOUND = "array<struct<start:int,end:int,priority:int,label:string,confidence:double>>"


def _detections(text: Column, folded: Column, rules: list[Rule]) -> Column:
    """What the rules find in lower-case ``text``, before suppression; ``folded`` has one space for each gap or hyphen."""
    table = F.from_json(F.lit(json.dumps([asdict(rule) for rule in rules])), RULE)
    gated = F.filter(table, lambda rule: F.contains(folded, rule["keyword"]))
    return F.flatten(F.transform(gated, lambda rule: F.transform(
        match_spans(text, rule["pattern"]),
        lambda s: F.struct(s["start"], s["end"], rule["priority"], rule["label"], rule["confidence"]),
    ))).cast(FOUND)


def _beats(y: Column, x: Column) -> Column:
    """Whether detection ``y`` suppresses the overlapping detection ``x``."""
    overlap = (y["start"] < x["end"]) & (x["start"] < y["end"])
    holds = lambda outer, inner: (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])
    first = y["priority"] < x["priority"]
    return overlap & F.when(holds(y, x) & holds(x, y), first).when(holds(y, x), True).when(holds(x, y), False).otherwise(first)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence notices of every whole text.

    Returns doc_id, n_words, ``places`` (array of the word indexes at which one of
    ``phrases`` starts, ascending), ``phrase_labels``, ``detections`` (start, end,
    priority, label, confidence of the rules' findings that nothing suppresses;
    code points, end exclusive) and ``labels`` of both.  Letters A-Z count as
    lower case.  NULL counts as the empty text; texts without a notice have empty
    arrays.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hinted = "(?i)" + "|".join([phrase.replace(" ", SEPARATOR) for phrase in phrases] + [spaced(HINT)])
    lowered = docs.select(
        "doc_id",
        F.size(F.array_remove(F.split(text, SEPARATOR), "")).cast("long").alias("n_words"),
        F.when(text.rlike(hinted), F.translate(text, UPPER, LOWER)).otherwise("").alias("text"),
    )
    words, rules = F.split("text", SEPARATOR), license_rules()
    # Folded once: a plain column would be worked out again for every rule.
    folded = F.array(F.regexp_replace("text", rf"-\s*|{GAP}", " "))
    detections = F.transform(folded, lambda once: _detections(F.col("text"), once, rules))[0]
    found = lowered.select(
        "doc_id", "n_words",
        F.filter(words, lambda w: w != "").alias("words"),
        F.when(F.col("text") != "", detections).alias("all"),
    )
    places = {label: _phrase_places(F.col("words"), phrase) for phrase, label in phrases.items()}
    found = found.select("doc_id", "n_words", "all", *(column.alias(f"at_{n}") for n, column in enumerate(places.values())))
    labels = F.array_compact(F.array(*(F.when(F.size(f"at_{n}") > 0, label) for n, label in enumerate(places))))
    everything = F.coalesce("all", F.array().cast(FOUND))
    kept = F.filter(everything, lambda x: ~F.exists(everything, lambda y: _beats(y, x)))
    return (
        found.select("doc_id", "n_words", F.array_sort(F.concat(*(f"at_{n}" for n in range(len(places))))).alias("places"),
                     labels.alias("phrase_labels"), F.array_sort(kept).alias("detections"))
        .withColumn("labels", F.array_sort(F.array_distinct(F.concat("phrase_labels", F.transform("detections", lambda d: d["label"])))))
    )
