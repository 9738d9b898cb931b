"""Licences that a text states, recognised by their sentences.

Known licence sentences are found in the normalised text, whether they are wrapped or stand
on a line of their own; the sequence of their identifiers is then matched against rules.
Everything is a built-in Spark expression within the row, and texts without any licence
word skip the work.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.quality import let
from tablelens.session import read_table

#: Sentences of public licence texts and notices, by identifier.  ``...`` stands for a name of up to 16 words.
SENTENCES: dict[str, str] = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-title": "MIT License",
    "mit-title-2": "The MIT License",
    "mit-title-3": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-asf": "The ASF licenses this file to You under the Apache License, Version 2.0",
    "apache-asf-2": "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\")",
    "apache-text": "Apache License Version 2.0, January 2004",
    "gpl2-text": "GNU General Public License Version 2, June 1991",
    "gpl3-text": "GNU General Public License Version 3, 29 June 2007",
    "lgpl21-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl2-text": "Mozilla Public License Version 2.0",
    "epl2-text": "Eclipse Public License - v 2.0",
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-endorse": "Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-2-title": "BSD 2-Clause License",
    "bsd-3-title": "BSD 3-Clause License",
    "lgpl-free": "This library is free software",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "lgpl2-later": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "lgpl21-notice": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "lgpl3-notice": "This work is licensed under the GNU Lesser General Public License, version 3",
    "agpl3-notice": "This work is licensed under the GNU Affero General Public License, version 3",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-notice": "Licensed under the Mozilla Public License, Version 2.0",
    "isc-title": "ISC License",
    "isc-notice": "Licensed under the ISC License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "epl1-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl2-terms-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0",
    "epl2-terms-3": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0",
    "epl2-terms-4": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html",
    "epl2-notice": "Licensed under the Eclipse Public License 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc0": "This work is dedicated to the public domain under CC0 1.0",
}

#: Licences and the sentences that state them, in this order.  Where the sentences of one
#: rule begin those of a longer rule that matches, only the longer one counts.
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("MIT", ("mit-grant", "mit-keep")),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-title-2",)),
    ("MIT", ("mit-title-3",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("Apache-2.0", ("apache-notice-2", "apache-comply")),
    ("Apache-2.0", ("apache-notice",)),
    *(("Apache-2.0", (name,)) for name in ("apache-asf", "apache-asf-2", "apache-text")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-later")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-later")),
    ("GPL-2.0-only", ("gpl2-notice",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("BSD-2-Clause", ("bsd-2-title",)),
    ("BSD-3-Clause", ("bsd-3-title",)),
    ("GPL-2.0-only", ("gpl-free", "gpl2-only")),
    *((licence, (free, terms)) for free in ("lgpl-free", "gpl-free") for licence, terms in (
        ("LGPL-2.0-or-later", "lgpl2-later"), ("LGPL-2.1-or-later", "lgpl21-later"), ("LGPL-3.0-or-later", "lgpl3-later"))),
    ("LGPL-2.1-only", ("lgpl21-notice",)),
    ("LGPL-3.0-only", ("lgpl3-notice",)),
    ("AGPL-3.0-or-later", ("gpl-free", "agpl3-later")),
    ("AGPL-3.0-only", ("agpl3-notice",)),
    ("MPL-2.0", ("mpl2-form",)),
    ("MPL-2.0", ("mpl2-notice",)),
    # a full text by its title: it states the version it is, and whatever notices it holds besides
    *((licence, (name,)) for licence, name in (("GPL-2.0-only", "gpl2-text"), ("GPL-3.0-only", "gpl3-text"), ("LGPL-2.1-only", "lgpl21-text"), ("LGPL-3.0-only", "lgpl3-text"),
                                               ("AGPL-3.0-only", "agpl3-text"), ("MPL-2.0", "mpl2-text"), ("EPL-2.0", "epl2-text"))),
    *(("ISC", (name,)) for name in ("isc-title", "isc-notice", "isc-grant", "isc-grant-2")),
    ("EPL-1.0", ("epl1-terms",)),
    *(("EPL-2.0", (name,)) for name in ("epl2-terms", "epl2-terms-2", "epl2-terms-3", "epl2-terms-4", "epl2-notice")),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-4.0", ("cc-by-4-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC0-1.0", ("cc0",)),
]
# every licence can also be stated by its identifier
for _licence in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"spdx-{_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append((_licence, (f"spdx-{_licence}",)))

#: Sentences end at a stop before white space, and can begin and end at line breaks.
STOPS = r"[.;:!?]+(?=\s|$)"
#: A text without these words states no licence.
HINT = r"(?i)licen[sc]e|hereby\W+granted|redistribut|public\W+domain"


def normalised(sentence: str) -> str:
    """Lower case, with single spaces between words of letters and digits."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def sentence_pattern() -> str:
    """A pattern for every known sentence in a text of lower-case words, line breaks and stops.

    Words may be parted by line breaks, and by a stop where the known sentence has one.
    Of sentences that begin alike the longest is found.
    """
    def pattern(sentence: str) -> str:
        if "..." in sentence:
            return rf"[ \n]+(?:[a-z0-9]+[ \n.]+){{1,16}}?".join(map(pattern, sentence.split("...")))
        parts = [normalised(x).split() for x in re.split(STOPS, sentence)]
        return r"[ \n.;:!?]+".join(r"[ \n]+".join(words) for words in parts if words)

    known = "|".join(pattern(s) for s in sorted(SENTENCES.values(), key=lambda s: -len(normalised(s))))
    return rf"(?<=^|^ |[\n.;:!?]|[\n.;:!?] )(?:{known})(?= ?(?:[\n.;:!?]|\z))"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of ``text``, in order; other sentences are left out."""
    known = F.create_map(*(F.lit(x) for name, s in SENTENCES.items() for x in (normalised(s), name)))
    plain = F.regexp_replace(F.lower(text), r"[.;:!?]+(?=\S)|[^a-z0-9\n.;:!?]+", " ")
    # a stop before a quotation mark or bracket leaves two spaces
    found = F.regexp_extract_all(F.regexp_replace(plain, " {2,}", " "), F.lit(sentence_pattern()), F.lit(0))
    gaps = "|".join(rf"(?<=^{normalised(before)} ).*(?={normalised(after)}$)" for before, after in (s.split("...") for s in SENTENCES.values() if "..." in s))
    return F.transform(found, lambda s: F.element_at(known, F.regexp_replace(F.regexp_replace(s, "[^a-z0-9]+", " "), gaps, "")))


def stated(ids: Column) -> Column:
    """Licences whose rules match the sequence ``ids``, in order of the rules."""
    def pattern(sentences: tuple[str, ...]) -> str:
        n = len(sentences)
        longer = [",".join(other[n:]) for _, other in RULES if len(other) > n and other[:n] == sentences]
        return f",{','.join(sentences)}," + (f"(?!(?:{'|'.join(longer)}),)" if longer else "")

    line = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))
    found = let(line, lambda x: F.array(*(F.when(x.rlike(pattern(s)), F.lit(licence)) for licence, s in RULES)))
    return F.array_distinct(F.array_compact(found))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licenses``, the licences a text states, and ``license_sentences``, the known sentences behind them.

    Null texts and texts without a known licence have empty arrays.
    """
    none = F.array().cast("array<string>")
    hinted = F.coalesce(F.col(text).rlike(HINT), F.lit(False))
    found = docs.withColumn("license_sentences", F.when(hinted, sentence_ids(F.col(text))).otherwise(none))
    return found.withColumn("licenses", F.when(F.size("license_sentences") > 0, stated(F.col("license_sentences"))).otherwise(none))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses", "license_sentences")
