"""Texts of common licences and the notices by which projects refer to them."""

from __future__ import annotations

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_MIT = (
    "MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software. " + _AS_IS
)
_ISC = (
    "ISC License. Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
    "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License."
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
    "purpose, commercial or non-commercial, and by any means."
)
# Short name, full name, version and date of the licences of the GNU project.
_GNU = [
    ("GPL", "GNU General Public License", "2", "June 1991"),
    ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(short: str, name: str, version: str, date: str) -> list[str]:
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    published = f"{free} {name} as published by the Free Software Foundation, either version {version} of the License"
    warranty = (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the"
    )
    return [
        f"{name} Version {version}, {date}",
        f"This work is licensed under the {name}, version {version}.",
        f"{published}, or (at your option) any later version.",
        f"{published}, or (at your option) any later version. {warranty} {name} for more details. You should have "
        f"received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.",
        f"Licensed under the {short} v{version}.",
    ]


def _templates() -> dict[str, list[str]]:
    out = {
        "MIT": [_MIT, "Released under the MIT License.", "Licensed under the MIT License. See the LICENSE file in the project root for license information."],
        "ISC": [_ISC, "Released under the ISC License."],
        "BSD-2-Clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER, "Licensed under the BSD 2-Clause License."],
        "BSD-3-Clause": [
            _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
            "Licensed under the BSD 3-Clause License.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        ],
        "Apache-2.0": [_APACHE_HEADER, "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
        "MPL-2.0": [_MPL_HEADER, "Mozilla Public License Version 2.0", "Licensed under the Mozilla Public License, version 2.0."],
        "Unlicense": [_UNLICENSE],
    }
    for short, name, version, date in _GNU:
        out[f"{short}-{version if '.' in version else version + '.0'}"] = _gnu_notices(short, name, version, date)
    for short, name in _CREATIVE_COMMONS.items():
        out[f"CC-{short}-4.0"] = [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    for licence, texts in out.items():
        texts.append(f"SPDX-License-Identifier: {licence}")
        if "GPL" in licence:
            texts += [f"SPDX-License-Identifier: {licence}-only", f"SPDX-License-Identifier: {licence}-or-later"]
    return out


TEMPLATES = _templates()
