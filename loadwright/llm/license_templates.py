"""Templates for common licence texts and notices, written in the :mod:`token_automata` markup."""

from dataclasses import dataclass

# Confidence that a licence applies, by match type: a mention of its name, a licence notice, or its full terms.
MENTION_CONFIDENCE = 0.4
NOTICE_CONFIDENCE = 0.8
TERMS_CONFIDENCE = 1.0


@dataclass(frozen=True)
class Template:
    label: str
    confidence: float
    markup: str


def optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def replaceable(name: str, min_words: int, max_words: int) -> str:
    return f'<<var;name="{name}";words={min_words}-{max_words}>>'


HOLDER = replaceable("holder", 1, 12)
UNDER_PHRASE = f"under {optional('the terms of')} {optional('the')} {optional('a')}"
VERSION_PREFIX = f"{optional('version')} {optional('v')}"

MIT_TERMS = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {optional("(including the next paragraph)")} shall be
included in all copies or substantial portions of the Software.
The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to
the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall {HOLDER}
be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
from, out of or in connection with the Software or the use or other dealings in the Software.
"""

ISC_TERMS = f"""
Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
The software is provided "as is" and {HOLDER} disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness. In no event shall {HOLDER} be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether
in an action of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software.
"""

BULLET = replaceable("bullet", 0, 1)
BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = f"""
{BULLET} Neither the name of {HOLDER} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = f"""
This software is provided by {HOLDER} "as is" and any express or implied warranties, including, but not limited to,
the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall
{HOLDER} be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including,
but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business
interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort
(including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
possibility of such damage.
"""

APACHE_HEADER = f"""
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at {replaceable("address", 1, 12)}
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "as is" basis, without warranties or conditions of any kind, either express or implied.
{optional("See the License for the specific language governing permissions and limitations under the License.")}
"""

PUBLISHER = optional(
    f"as published by the Free Software Foundation, {optional('either')}"
)
GNU_LICENSES = (
    ("gpl-2.0", "General Public License", "2"),
    ("gpl-3.0", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3.0", "Lesser General Public License", "3"),
    ("agpl-3.0", "Affero General Public License", "3"),
)
CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    Template("mit", MENTION_CONFIDENCE, "MIT License"),
    Template("apache", MENTION_CONFIDENCE, "Apache License"),
    Template("gpl", MENTION_CONFIDENCE, "General Public License"),
    Template("mit", NOTICE_CONFIDENCE, f"{UNDER_PHRASE} MIT License"),
    Template(
        "apache-2.0",
        NOTICE_CONFIDENCE,
        f"{UNDER_PHRASE} Apache License, {VERSION_PREFIX} 2.0",
    ),
    Template(
        "mpl-2.0",
        NOTICE_CONFIDENCE,
        f"subject to the terms of the Mozilla Public License, {VERSION_PREFIX} 2.0",
    ),
    Template(
        "unlicense",
        NOTICE_CONFIDENCE,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0-1.0",
        NOTICE_CONFIDENCE,
        f"{UNDER_PHRASE} {optional('Creative Commons')} CC0 1.0",
    ),
    Template("all-rights-reserved", NOTICE_CONFIDENCE, "All rights reserved."),
    *(
        Template(
            label,
            NOTICE_CONFIDENCE,
            f"{UNDER_PHRASE} GNU {name} {PUBLISHER} {VERSION_PREFIX} {version}",
        )
        for label, name, version in GNU_LICENSES
    ),
    *(
        Template(
            f"cc-{code}-{version}",
            NOTICE_CONFIDENCE,
            f"{UNDER_PHRASE} {name} {version}",
        )
        for code, title in CREATIVE_COMMONS_LICENSES
        for name in (f"CC {code}", f"Creative Commons {title}")
        for version in ("3.0", "4.0")
    ),
    Template("mit", TERMS_CONFIDENCE, MIT_TERMS),
    Template("isc", TERMS_CONFIDENCE, ISC_TERMS),
    Template("bsd-2-clause", TERMS_CONFIDENCE, BSD_CONDITIONS + BSD_DISCLAIMER),
    Template(
        "bsd-3-clause",
        TERMS_CONFIDENCE,
        BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER,
    ),
    Template("apache-2.0", TERMS_CONFIDENCE, APACHE_HEADER),
)
