"""Catalogues of known licences, as `(licence, text)` DataFrames keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession

from roadcast.llm.rows import literal_table

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Components of a one-line licence notice. The catalogue includes every combination.
_NOTICE_SUBJECTS = [
    "",
    *(f"This {noun} is" for noun in ("work", "file", "project", "software")),
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]
_NOTICE_PREPOSITIONS = ["under", "under a", "under the", "under the terms of the"]
_LICENCE_NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

# Official text of the short licences and the standard Apache License header.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
"""
_BSD_NO_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written
   permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_2_CLAUSE = _BSD_CONDITIONS + _BSD_DISCLAIMER
BSD_3_CLAUSE = _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_LICENCE_TEXTS = {
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD_2_CLAUSE,
    "BSD-3-Clause": BSD_3_CLAUSE,
    "ISC": ISC,
    "MIT": MIT,
}


def common_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts, with and without titles, and common one-line notices."""
    entries = [
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
        ("Apache-2.0", APACHE_HEADER.partition(";")[0]),
        *(
            (licence, f"SPDX-License-Identifier: {licence}")
            for licence in _LICENCE_NAMES
        ),
    ]
    for licence, body in _LICENCE_TEXTS.items():
        name = _LICENCE_NAMES[licence][0]
        titles = ["", name, f"The {name}", f"The {name} ({licence})"]
        entries += [(licence, title + body) for title in titles]
    entries += [
        (licence, f"{subject} {verb} {preposition} {name}")
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
        for preposition in _NOTICE_PREPOSITIONS
    ]
    records = [{"licence": licence, "text": text} for licence, text in entries]
    return literal_table(spark, "licence STRING, text STRING", records)


def read_licence_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one licence per `<identifier>.txt` file, the layout used by the SPDX licence list."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    licence_expr = r"regexp_replace(_metadata.file_name, r'\.txt$', '')"
    return files.selectExpr(f"{licence_expr} AS licence", "value AS text")
