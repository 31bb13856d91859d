"""Built-in license texts and notices that require no external files.

Licenses use SPDX identifiers and their published texts. Notices are generated from templates, and
long licenses are stored only as digests.
"""

from collections.abc import Iterator
from itertools import product

# Ordered from least to most restrictive. "reserved" comes first because any grant overrides it.
LICENSE_CATEGORIES = (
    "reserved",
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
)

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details."""

_GNU_HEADER_END = """You should have received a copy of the {name} along with this {work}. If not,
see <http://www.gnu.org/licenses/>."""

# Maps each license family to its category, versions and aliases.
_LICENSE_FAMILIES = {
    "MIT": ("permissive", [""], ["Expat"]),
    "ISC": ("permissive", [""], []),
    "0BSD": ("permissive", [""], ["BSD Zero Clause", "Zero-Clause BSD"]),
    "BSD-2-Clause": ("permissive", [""], ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", [""], ["3-Clause BSD", "New BSD", "Modified BSD"]),
    "Zlib": ("permissive", [""], []),
    "Artistic-1.0-Perl": ("weak-copyleft", [""], []),
    "Apache": ("permissive", ["2.0"], ["Apache License", "Apache Software License"]),
    "MPL": ("weak-copyleft", ["1.1", "2.0"], ["Mozilla Public License"]),
    "EPL": ("weak-copyleft", ["1.0", "2.0"], ["Eclipse Public License"]),
    "LGPL": (
        "weak-copyleft",
        ["2.1", "3.0"],
        ["GNU Lesser General Public License", "GNU LGPL"],
    ),
    "GPL": ("copyleft", ["2.0", "3.0"], ["GNU General Public License", "GNU GPL"]),
    "AGPL": ("copyleft", ["3.0"], ["GNU Affero General Public License", "GNU AGPL"]),
    "GFDL": ("copyleft", ["1.2", "1.3"], ["GNU Free Documentation License"]),
    "Unlicense": ("public-domain", [""], []),
    "CC0": ("public-domain", ["1.0"], ["Creative Commons Zero"]),
}

# Variants of the Creative Commons Attribution license.
_CREATIVE_COMMONS_VARIANTS = {
    "": ("permissive", ""),
    "-SA": ("copyleft", "ShareAlike"),
    "-ND": ("restricted", "NoDerivatives"),
    "-NC": ("restricted", "NonCommercial"),
    "-NC-SA": ("restricted", "NonCommercial-ShareAlike"),
    "-NC-ND": ("restricted", "NonCommercial-NoDerivatives"),
}

# The `canonical_digest` of each long license's published text. A second digest, if present, covers
# the text up to "END OF TERMS AND CONDITIONS", because the appendix after it is often omitted.
_LONG_TEXT_DIGESTS = {
    "Apache-2.0": [
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a"],
    "GFDL-1.2": ["addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"],
    "GFDL-1.3": ["1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47"],
    "GPL-2.0": [
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ],
    "GPL-3.0": [
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ],
    "LGPL-2.1": [
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ],
    "LGPL-3.0": ["a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"],
    "MPL-1.1": ["6a73418c469b880b609f6c16f1c936e49c495fe907a7e1c4f270c4a290179d6d"],
    "MPL-2.0": ["86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"],
}

# Sentence fragments used to generate one-line license notices.
_NOTICE_SUBJECTS = ("work", "file", "code", "project", "software", "content")
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_ARTICLES = ("", "the", "the terms of the")


def iter_builtin_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, category, text)`` for every built-in license text and notice."""
    yield ALL_RIGHTS_RESERVED_ID, "reserved", "All rights reserved."
    for identifier, category, family, version, aliases in _iter_licenses():
        texts = [
            *_generate_notices(
                identifier, _generate_titles([family, *aliases], version)
            ),
            *_generate_full_texts(identifier, aliases, version),
        ]
        yield from ((identifier, category, text) for text in texts)


def iter_builtin_digests() -> Iterator[tuple[str, str, str]]:
    """Yield ``(identifier, category, digest)`` for every long license text."""
    for identifier, category, *_ in _iter_licenses():
        yield from (
            (identifier, category, digest)
            for digest in _LONG_TEXT_DIGESTS.get(identifier, [])
        )


def _iter_licenses() -> Iterator[tuple[str, str, str, str, list[str]]]:
    families = _LICENSE_FAMILIES | {
        f"CC-BY{suffix}": (
            category,
            ["3.0", "4.0"],
            [f"Creative Commons Attribution {terms}"],
        )
        for suffix, (category, terms) in _CREATIVE_COMMONS_VARIANTS.items()
    }
    for family, (category, versions, aliases) in families.items():
        for version in versions:
            yield f"{family}-{version}".rstrip("-"), category, family, version, aliases


def _generate_titles(names: list[str], version: str) -> list[str]:
    versions = sorted({version, version.removesuffix(".0")})
    suffixes = ["", "License"]
    if names[0].startswith("CC"):
        versions, suffixes = [version], [
            *suffixes,
            "International License",
            "Universal",
        ]
    elif version:
        versions = [
            f"{prefix} {number}"
            for prefix in ("", "v", "version")
            for number in versions
        ]
    return [" ".join(parts) for parts in product(names, versions, suffixes)]


def _generate_notices(identifier: str, titles: list[str]) -> Iterator[str]:
    for suffix in ("", "-only", "-or-later") if "GPL" in identifier else ("",):
        yield f"SPDX-License-Identifier: {identifier}{suffix}"
    subjects = ["", *(f"This {work} is" for work in _NOTICE_SUBJECTS)]
    for title in titles:
        yield f"License: {title}"
        # Once whitespace is stripped, "a GPL" would collide with "AGPL".
        articles = (
            _NOTICE_ARTICLES if title.startswith("GPL") else ("a", *_NOTICE_ARTICLES)
        )
        for subject, verb, article in product(subjects, _NOTICE_VERBS, articles):
            yield f"{subject} {verb} under {article} {title}."


def _generate_full_texts(
    identifier: str, aliases: list[str], version: str
) -> Iterator[str]:
    bodies = {
        "MIT": [MIT],
        "ISC": [_ISC.format(condition=_ISC_CONDITION)],
        "0BSD": [_ISC.format(condition="")],
        "BSD-2-Clause": [_BSD.format(third_clause="")],
        "BSD-3-Clause": [_BSD.format(third_clause=_BSD_THIRD_CLAUSE)],
        "Apache-2.0": [_APACHE_HEADER],
        "MPL-2.0": [_MOZILLA_HEADER],
    }.get(identifier, [])
    if "GPL" in identifier:
        bodies = [
            header.format(
                work=work, name=aliases[0], version=version.removesuffix(".0")
            )
            for header in (_GNU_HEADER, f"{_GNU_HEADER}\n\n{_GNU_HEADER_END}")
            for work in ("program", "library")
        ]
    title = f"{identifier} License"
    headings = ("", title, f"The {title}", f"The {title} ({identifier})")
    for heading, rights_notice, body in product(
        headings, ("", "All rights reserved."), bodies
    ):
        yield f"{heading}\n{rights_notice}\n{body}"
