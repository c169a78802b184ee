"""Templates for common licence notices, keyed by SPDX identifier where one exists."""

from collections.abc import Iterator

# Short notices that reference a licence by name.
NOTICE_TEMPLATES = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
    "Text is available under the {}",
)

LICENSE_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
}

GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Body text of the short public licences, and the recommended file headers of the long ones.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield from LICENSE_NAMES.items()
    for spdx_id, (name, version) in GNU_LICENSES.items():
        yield spdx_id, f"{name}, version {version}"
    for terms in CREATIVE_COMMONS_LICENSES:
        full_name = "-".join(CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        yield f"CC-{terms}-4.0", f"CC {terms} 4.0"
        yield f"CC-{terms}-4.0", f"Creative Commons {full_name} 4.0 International License"


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in (licence identifier, template text) pairs."""
    return [
        *(
            (spdx_id, template.format(name))
            for spdx_id, name in _iter_license_names()
            for template in NOTICE_TEMPLATES
        ),
        *(
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in dict(_iter_license_names())
        ),
        *(
            (spdx_id, GNU_HEADER.format(*details))
            for spdx_id, details in GNU_LICENSES.items()
        ),
        ("Apache-2.0", APACHE_HEADER),
        ("MPL-2.0", MPL_HEADER),
        ("MIT", MIT_GRANT),
        ("MIT", f"{MIT_GRANT}\n\n{MIT_CONDITIONS}"),
        ("ISC", ISC_GRANT),
        ("BSD-2-Clause", f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{BSD_CONDITIONS}\n\n{BSD_THIRD_CLAUSE}\n\n{BSD_DISCLAIMER}"),
        ("All-Rights-Reserved", "All rights reserved"),
    ]
