"""Text templates for detecting common licences, keyed by SPDX id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in notices.
_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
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
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}

# Standard licence headers and grant clauses.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind}General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_GRANTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero ", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.""",
    "GPL-1.0": _GNU_HEADER.format(kind="", version="1"),
    "GPL-2.0": _GNU_HEADER.format(kind="", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "LGPL-2.0": _GNU_HEADER.format(kind="Library ", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser ", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser ", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def create_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in SPDX tags, names, headers and grants as (``license``, ``text``) rows."""
    rows = list(_GRANTS.items())
    for license_id, names in _NAMES.items():
        variants = [*names, *(f"Licensed under the {name}" for name in names)]
        rows += [
            (license_id, text)
            for text in (f"SPDX-License-Identifier: {license_id}", *variants)
        ]
    templates = F.array(*(F.struct(F.lit(name), F.lit(text)) for name, text in rows))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(templates))
        .toDF("license", "text")
    )


def read_templates(spark: SparkSession, template_dir: str) -> DataFrame:
    """Read full licence texts from files named ``<id>.txt``, as in the SPDX licence list."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(template_dir, wholetext=True).select(
        license_id.alias("license"), F.expr("value text")
    )
