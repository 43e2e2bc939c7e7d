"""Templates of license texts and of the short notices that name a license.

``<<optional>>`` ... ``<</optional>>`` may be missing, ``<<any N>>`` stands for up to N words
of any wording, and ``<<or>>`` parts alternatives. All other words are mandatory.
"""

from __future__ import annotations

_COPYRIGHT = "<<optional>>Copyright <<any 25>><</optional>>"

_MIT = f"""
<<optional>><<optional>>The<</optional>> MIT License <<optional>>MIT<</optional>><</optional>> {_COPYRIGHT}

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice <<optional>>(including the next paragraph)<</optional>>
shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
<<optional>><<optional>>The<</optional>> ISC License<</optional>> {_COPYRIGHT}

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND <<any 4>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 4>> BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_OPENING = f"""
<<optional>>BSD <<any 1>> Clause License<</optional>> {_COPYRIGHT}

Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

<<optional>>1.<</optional>> Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

<<optional>>2.<</optional>> Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_ADVERTISING = """
<<optional>>3.<</optional>> All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by <<any 20>>
"""

_BSD_NO_ENDORSEMENT = """
<<optional>>3.<</optional>> <<optional>>4.<</optional>> Neither the name of <<any 12>> nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior
written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<any 8>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL <<any 8>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = f"""
{_COPYRIGHT}

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

<<any 1>>://www.apache.org/licenses/LICENSE-2.0 <<optional>>.txt<</optional>>

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""


def _gpl_header(version: int) -> str:
    return f"""
{_COPYRIGHT}

This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License
for more details.

<<optional>>You should have received a copy of the GNU General Public License along with this program
<<any 20>><</optional>>
"""


# Whole license texts, and the headers that the longest licenses prescribe for source files.
TEXTS = {
    "MIT-text": _MIT,
    "ISC-text": _ISC,
    "BSD-2-Clause-text": _BSD_OPENING + _BSD_DISCLAIMER,
    "BSD-3-Clause-text": _BSD_OPENING + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "BSD-4-Clause-text": _BSD_OPENING + _BSD_ADVERTISING + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0-header": _APACHE_HEADER,
    "GPL-2.0-header": _gpl_header(2),
    "GPL-3.0-header": _gpl_header(3),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Short notices that put a text under a license.
NOTICES = {
    "MIT": "under the <<optional>>terms of the<</optional>> MIT License",
    "Apache-2.0": "Licensed under the Apache License, <<optional>>Version<</optional>> 2.0",
    "GPL-3.0": """<<optional>>GNU<</optional>> General Public License <<optional>>as published by the Free
        Software Foundation; either<</optional>> version 3""",
    "GPL-2.0": """<<optional>>GNU<</optional>> General Public License <<optional>>as published by the Free
        Software Foundation; either<</optional>> version 2""",
} | {
    f"CC-{code}-{version}": f"CC {code} {version} <<or>> Creative Commons {name} {version}"
    for code, name in _CREATIVE_COMMONS.items()
    for version in ("2.0", "2.5", "3.0", "4.0")
}
