r"""Finding known licences in documents by canonical digests.

Two copies of a licence differ in case, punctuation, line breaks, copyright
notices, list numbers and spelling. A text is brought to a canonical form without these
differences, and the digest of the whole form is joined to the digests of known
licences. The same lookup is made for every line of a text, as documents often
name their licence in a line of its own. All of it is built-in column functions
and plain joins.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of a licence may also have a line that starts with "copyright" or "(c)"; a notice goes on with a sign or year.
YEAR = r"[\[{<(]?(?:[0-9]{4}|yyyy|year)"
COPYRIGHT_NOTICE = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*+(?:copyright[ \t:]*(?:\(c\)|©|{YEAR}|[^\n]*all rights reserved)"
    rf"|(?:\(c\)|©)[ \t]*(?:copyright|{YEAR})|all rights reserved[^\p{{L}}\p{{N}}\n]*$)[^\n]*$"
)
# Numbers of list items follow a blank line or the end of a clause, wherever lines break.
ITEM_NUMBER = (
    r"\(?\b(?:[0-9]{1,2}|[a-z])[.)](?=\s)"
    r"(?<=(?:(?:\A|\n[ \t\r]{0,9}\n)\s{0,40}|(?:[.:;,*]|\band)\s{1,40})\(?[0-9a-z]{1,2}[.)])"
)
# Spellings that licences use for the same word, as whole or first words of a text without punctuation.
EQUIVALENT = {
    " licence": " license", " sub license": " sublicense", " sublicence": " sublicense",
    " non infringement ": " noninfringement ", " copyright owner": " copyright holder", " http ": " https ",
}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_3 = BSD_2.replace("\nTHIS SOFTWARE IS PROVIDED", """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED""")
TEXTS = {"MIT": MIT, "ISC": ISC, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD_3}

# What notices call a licence; its own text may also start with one of these.
NAMES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    **{
        f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"CC {kind} 4.0 License", f"Creative Commons {name} 4.0 International License"]
        for kind, name in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
}
# Copies of a long licence often lack what stands around its terms: these patterns match parts that may be missing.
OPTIONAL_PARTS = [
    r"(?s)(?<=END OF TERMS AND CONDITIONS).*", r"(?s)\s*END OF TERMS AND CONDITIONS.*", r"(?s)\n *Exhibit B - .*",
    r"(?s)\n *Copyright \[yyyy\].*",
    r"(?s)\A.*?=\n(?=\s*Creative Commons Attribution)|\n=+\n\s*Creative Commons is not a party.*",
    r"(?s)\A.*?=\n(?=\s*Creative Commons Attribution)", r"(?s)\n=+\n\s*Creative Commons is not a party.*",
]
# Wordings of earlier and later copies, each as patterns and what they say instead.
FSF_ADDRESS = r"51 Franklin Street, Fifth Floor,\s+Boston, MA 02110-1301,? USA"
EDITIONS = [
    {}, {FSF_ADDRESS: "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"}, {FSF_ADDRESS: "675 Mass Ave, Cambridge, MA 02139, USA"},
    {rf"write to the Free Software\s+Foundation, Inc.,\s+{FSF_ADDRESS}": "see https://www.gnu.org/licenses/",
     FSF_ADDRESS: "https://fsf.org/", "Ty Coon": "Moe Ghoul"},
]
NAMES_OF_OTHERS = [{}, {"GNU Lesser": "GNU Library"}, {"licenses/why-not-lgpl": "philosophy/why-not-lgpl"}]
SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This document is "]
VERBS = ["licensed", "released", "distributed"]


def _form(text: Column) -> Column:
    """text in lower case without copyright notices, item numbers and punctuation; line feeds stay."""
    form = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_NOTICE, ""), ITEM_NUMBER, "")
    return F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " ")


def _digest(words: Column) -> Column:
    """Digest of words divided by single spaces; null if there are none."""
    form = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        form = F.replace(form, F.lit(spelling), F.lit(usual))
    return F.when(F.length(form) > 2, F.sha2(form, 256))


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text's canonical form; null for null and for texts without a letter or digit."""
    return _digest(F.regexp_replace(_form(text), r" *\n[ \n]*", " "))


def long_texts() -> list[tuple[str, str]]:
    """(license, text) of the licences kept as files, in the extents and wordings that copies have."""
    found = []
    for file in (files("revlens.llm") / "license_texts").iterdir():
        whole = file.read_text(encoding="utf-8")
        worded = set()
        for edition, names in product(EDITIONS, NAMES_OF_OTHERS):
            text = whole
            for pattern, instead in (edition | names).items():
                text = re.sub(pattern, instead, text, flags=re.IGNORECASE)
            worded.add(text)
        extents = worded | {re.sub(part, "", text) for text in worded for part in OPTIONAL_PARTS}
        found += [(file.name.removesuffix(".txt"), text) for text in sorted(extents)]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences and notices that come with the library."""
    texts = [(key, heading + text) for key, text in TEXTS.items() for heading in ["", *(f"{n}\n" for n in NAMES[key])]]
    notices = [
        (key, f"{subject}{verb} under {the}{name}")
        for key, names in NAMES.items() for name in names
        for subject in SUBJECTS for verb in VERBS for the in ("", "the ")
    ]
    return spark.createDataFrame(texts + long_texts() + notices, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, digest, license and notices.

    license is the known licence that the whole text is, null if it is none (of
    AGPL-3.0 and the CC licences with NC or ND only notices are known);
    notices are the known licences, in order, that single lines of it are. known
    has license and text; of licences with equal digests the first by name
    counts. Null and blank texts have no digest and no notices. Repeated rows
    and rows without an id are looked up like any other; an empty table gives an
    empty result.
    """
    texts = known_licenses(docs.sparkSession) if known is None else known
    digests = texts.select("license", canonical_digest(F.col("text")).alias("digest")).groupBy("digest").agg(
        F.min("license").alias("license")
    )
    if known is None:  # a fixed list of short texts; Spark judges the size of any other
        digests = F.broadcast(digests)
    # Equal texts have equal notices, so these are gathered by text; only lines that are a notice leave their task.
    text_key = F.sha2(F.col(text_col), 256).alias("text_key")
    lines = docs.select(text_key, F.explode(F.split(_form(F.col(text_col)), "\n")).alias("line"))
    notices = (
        lines.select("text_key", _digest(F.col("line")).alias("digest"))
        .join(digests, "digest")
        .groupBy("text_key").agg(F.sort_array(F.collect_set("license")).alias("notices"))
    )
    return (
        docs.select(F.col(id_col), text_key, canonical_digest(F.col(text_col)).alias("digest"))
        .join(digests, "digest", "left")
        .join(notices, "text_key", "left")
        .select(id_col, "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
