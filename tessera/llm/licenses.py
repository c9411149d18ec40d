"""Licence texts in documents, found by the digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import read_table

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """3. Neither the name of the {0} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE {0} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {1} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS
OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

GNU_NOTICE = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published
by the Free Software Foundation; {2}."""


def _bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences with the usual names of their owners, and with or without numbers."""
    found = []
    for names in ("", *(BSD_NAMES.format(x) for x in ("copyright holder", "University", "<organization>"))):
        for who in (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER"), ("REGENTS", "REGENTS")):
            text = BSD_TERMS + names + BSD_DISCLAIMER.format(*who)
            name = "BSD-3-Clause" if names else "BSD-2-Clause"
            found += [(name, text), (name, text.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))]
    return found


def _gnu_notices() -> list[tuple[str, str]]:
    kinds = [("GPL", "General Public License", ("2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3"))]
    found = []
    for short, title, versions in kinds:
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            for thing in ("program", "library", "file", "software"):
                for terms in (f"either version {version} of the License, or (at your option) any later version", f"version {version} of the License"):
                    found.append((name, GNU_NOTICE.format(thing, title, terms)))
            found.append((name, f"This work is licensed under the GNU {title}, version {version}."))
            found += [(name, f"SPDX-License-Identifier: {name}{end}") for end in ("", "-only", "-or-later", "+")]
    return found


def _full_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier, and their terms without preamble and appendix."""
    found = []
    for file in sorted(files("tessera.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        found += [(name, text), (name, f"SPDX-License-Identifier: {name}")]
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            found += [(name, terms), (name, terms + end)]
            start = terms.rfind("TERMS AND CONDITIONS")
            found += [(name, text[terms.rfind("\n", 0, start) + 1 : len(terms)])] if start > 0 else []
    return found


# Licence identifiers with texts and notices that grant or reserve rights. A caller can pass others.
KNOWN_LICENSES = [
    *_full_texts(),
    *_bsd_texts(),
    *_gnu_notices(),
    ("MIT", MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]

# Spellings that mean the same. They are applied to known texts and documents alike, so a
# rule that also touches an unrelated word does no harm. None changes a text's length.
SPELLINGS = [("licence", "license"), ("isation", "ization"), ("ise", "ize"), ("ising", "izing"), ("yse", "yze")]


# Lines that name a copyright's owner. Lines of a wrapped licence can start with the same
# words, so what follows them in licences is excepted.
OWNER_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:©|\(c\)(?!\W*(?:the|under|you|representations)\b(?![^\n]*\b(?:19|20)\d\d\b))"
    r"|copyright\b(?![^\p{L}\p{N}\n]*(?:$|(?:holders?|notices?|and|laws?|line|disclaimer|owners?|ownership|interest|on"
    r"|permission|resulting|licen[cs]e|also|like|those|treaty|are|if|doctrines|patent|statement|or|of"
    r"|the (?:software|library|program|work))\b)))[^\n]*$"
)


def plain_lines(text: Column) -> Column:
    """Lower-case words of each line in one spelling, without owner lines and punctuation."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), OWNER_LINE, " "), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def _known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> list[tuple[str, str, int, int, str]]:
    """Licence, digest, characters, words and first word of each known text."""
    texts = F.inline(F.array(*[F.struct(F.lit(n).alias("license"), F.lit(t).alias("text")) for n, t in known]))
    words = F.trim(F.regexp_replace(plain_lines(F.col("text")), r"\s+", " "))
    table = spark.range(1).select(texts).select("license", words.alias("words")).where("words != ''").distinct()
    return [(r.license, r.digest, len(r.words), r.words.count(" ") + 1, r.words.split(" ")[0])
            for r in table.withColumn("digest", F.sha2("words", 256)).collect()]


def scan_licenses(
    docs: DataFrame, known: list[tuple[str, str]] = KNOWN_LICENSES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (doc_id, line, license): where a whole text or a run of whole lines is a known licence text.

    ``line`` is the run's first line and counts from 1; it is 0 where the entire document
    is the licence. How a licence is wrapped, and blank lines inside, do not matter. In a
    document that is nothing but a licence, only single lines are looked up besides. Null
    and empty texts match nothing; rows that repeat give their matches again. Known texts
    are few and broadcast, so documents are not shuffled.
    """
    table = _known_digests(docs.sparkSession, known)
    if not table:
        return docs.select(F.col(key).alias("doc_id"), F.lit(0).alias("line"), F.lit("").alias("license")).limit(0)
    names = ("license", "digest", "size", "words", "first")
    rows = F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, r, strict=True)]) for r in table]))
    first = lambda words: F.substring_index(words, " ", 1)

    lines = F.transform(F.split(plain_lines(F.col(text)), "\n"), lambda x, i: F.struct((i + 1).alias("line"), F.trim(x).alias("text")))
    # One-row generators keep the lines from being computed again where they are used.
    found = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("doc_id"), F.inline(F.array(F.struct(F.filter(lines, lambda x: x["text"] != "").alias("lines"))))
    )
    entire = F.array_join(F.col("lines.text"), " ")
    total = F.aggregate("lines", F.lit(-1), lambda n, x: n + F.length(x["text"]) + 1)
    is_known = total.isin(sorted({r[2] for r in table})) & F.sha2(entire, 256).isin(sorted({r[1] for r in table}))
    found = found.select("doc_id", "lines", F.inline(F.array(F.struct(total.alias("total"), is_known.alias("entire")))))
    starts = F.transform("lines", lambda x, i: F.struct(x["line"].alias("line"), i.alias("at"), first(x["text"]).alias("first")))
    starts = F.filter(starts, lambda x: x["first"].isin(sorted({r[4] for r in table})))
    top = F.struct(F.lit(0).alias("line"), F.lit(0).alias("at"), first(F.get("lines", F.lit(0))["text"]).alias("first"))
    starts = F.concat(F.when(F.col("entire"), F.array(top)).otherwise(F.slice(F.array(top), 1, 0)), starts)
    found = found.select("doc_id", "lines", "total", "entire", F.inline(starts))
    found = found.join(F.broadcast(docs.sparkSession.range(1).select(rows)), "first")
    # A known text has at most as many lines as words.
    run = F.array_join(F.slice("lines", F.col("at") + 1, F.col("words"))["text"], "\n")
    found = found.where((F.col("line") > 0) | (F.col("size") == F.col("total"))).withColumn("run", run)
    cut = F.substring("run", F.lit(1), F.col("size"))
    ends = (F.length("run") == F.col("size")) | (F.substring("run", F.col("size") + 1, F.lit(1)) == "\n")
    found = found.where(ends & ((F.col("line") == 0) | ~F.col("entire") | ~F.contains(cut, F.lit("\n"))))
    return found.where(F.sha2(F.replace(cut, F.lit("\n"), F.lit(" ")), 256) == F.col("digest")).select("doc_id", "line", "license")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licence texts and notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
