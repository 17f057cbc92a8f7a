"""Built-in licence catalogue: full texts of short licences, digests of long ones, and one-line notices."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from caregrid.llm.licences import build_catalogue
from caregrid.sources.report import create_report_df

# Standard texts of short licences, split into paragraphs.
_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or substantial portions
    of the Software.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE.""",
)
_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
    USE OR PERFORMANCE OF THIS SOFTWARE.""",
)
_BSD = (
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:""",
    """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
    """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
    OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
)
_APACHE_HEADER = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at""",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
    License for the specific language governing permissions and limitations under the License.""",
)
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    General Public License as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD[:3] + _BSD[4:],
    "BSD-3-Clause": _BSD,
    "Apache-2.0": _APACHE_HEADER,
}

# Digests of the full standard texts of long licences, as computed by ``build_catalogue``.
DIGESTS = {
    "Apache-2.0": "325e959ffe9a60c5ccf977ae5f029e8f9123dda19b6671f3ba831aa16d237621",
    "CC0-1.0": "4f6530ef8afb071da02856987d942fa78c0186c1cad1fb2791d3101fb8edd3f0",
    "GFDL-1.3": "09510e78cd06a5c0f2df152b7c7b5c2be0d56789a37cf7968bc3dd2f9ac3bbc9",
    "GPL-2.0": "e3d06e6dfad8e4b0a08017eab9295413135cebfbd89ca16533e8bc02ce43b470",
    "GPL-3.0": "14968dd75c869320e1d677012a9dd48f2ff3d97a2ed65b7bccff2710c6f09886",
    "LGPL-2.1": "06c9f9e4f3f84b54fae2cce50b2d5a371a92334f215c4f4c52d60991a60fcf15",
    "LGPL-3.0": "96526e43b9c8fac80d38a29bcbdea1acf26a46b94c8eb04610378b472d5638cd",
    "MPL-2.0": "4f371491c7a73e2e342f927a7928f816a6315dd17d0896b4549ae28799b2fc5c",
}

# Licence name aliases used in prose, keyed by SPDX identifier.
NAMES = {
    "AGPL-3.0": (
        "GNU Affero General Public License 3",
        "GNU AGPL 3",
        "AGPL 3",
        "AGPLv3",
    ),
    "Apache-2.0": ("Apache License 2", "Apache 2"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "CC0-1.0": ("CC0", "CC0 1", "CC0 1 Universal"),
    "EPL-2.0": ("Eclipse Public License 2", "EPL 2"),
    "GPL-2.0": ("GNU General Public License 2", "GNU GPL 2", "GPL 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License 3", "GNU GPL 3", "GPL 3", "GPLv3"),
    "ISC": ("ISC",),
    "LGPL-2.1": (
        "GNU Lesser General Public License 2.1",
        "GNU LGPL 2.1",
        "LGPL 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License 3",
        "GNU LGPL 3",
        "LGPL 3",
        "LGPLv3",
    ),
    "MIT": ("MIT",),
    "MPL-2.0": ("Mozilla Public License 2", "MPL 2"),
    "Unlicense": ("Unlicense",),
}

# Creative Commons licence conditions, their valid combinations, and the scope of each version.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Licence notice templates. Equivalent wordings are covered by normalisation.
NOTICES = (
    "Licensed under {}",
    "Licensed under {} License",
    "License: {}",
    "{} License",
    "SPDX-License-Identifier: {}",
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with columns ``licence`` (an SPDX identifier) and ``digest``."""
    aliases = dict(NAMES)
    for variant, (version, scope) in product(CC_KINDS, CC_VERSIONS.items()):
        full_name = f"Creative Commons {' '.join(CC_CONDITIONS[condition] for condition in variant.split('-'))} {version}"
        aliases[f"CC-{variant}-{version}"] = (full_name, f"{full_name} {scope}")

    rows = [
        (licence, notice.format(name))
        for licence in aliases
        for name in (licence, *aliases[licence])
        for notice in NOTICES
    ]
    rows += [
        (licence, NOTICES[-1].format(f"{licence}-{suffix}"))
        for licence in aliases
        if "GPL" in licence
        for suffix in ("only", "or-later")
    ]
    for licence, paragraphs in TEXTS.items():
        titles = ("", f"{licence} License", f"The {licence} License ({licence})")
        rows += [(licence, "\n".join([title, *paragraphs])) for title in titles]
    # These paragraphs identify their licence even when followed by other text.
    rows += [
        (licence, TEXTS[licence][0]) for licence in ("MIT", "ISC", "Apache-2.0")
    ] + [("MPL-2.0", _MPL_HEADER)]
    rows += [(f"GPL-{version}.0", _GPL_HEADER.format(version)) for version in (2, 3)]
    rows.append((ALL_RIGHTS_RESERVED, "All rights reserved."))
    digests = [(licence, bytes.fromhex(digest)) for licence, digest in DIGESTS.items()]
    short_text_catalogue = build_catalogue(
        create_report_df(spark, rows, "licence string, text string")
    )
    return short_text_catalogue.union(
        create_report_df(spark, digests, "licence string, digest binary")
    )


def licences_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalogue from a folder of text files, such as the SPDX list, using each file's name as ``licence``."""
    licence_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        spark.read.text(folder, wholetext=True)
        .select(licence_name, "value")
        .toDF("licence", "text")
    )
