"""Wordings of the common licenses: short notices, file headers and full texts.

Every notice has one or more wordings; each wording is a template of its own. Short
notices say that something is under a license, in the usual ways; a license that is
only mentioned is none. Full texts stand in the folder ``licenses``.
"""

from __future__ import annotations

import re
from pathlib import Path

#: A short notice is told by five words or more, so short names need a verb before them.
BEFORE_LONG = ("under", "under the", "under a", "terms of the")
BEFORE_SHORT = tuple(
    f"{verb} under {article}"
    for verb in ("licensed", "released", "distributed", "available", "published", "provided", "shared", "is", "are")
    for article in ("the", "a", "an", "")
) + ("the terms of the", "covered by the", "subject to the", "governed by the")

#: Names of licenses as short notices use them.
NAMES = {
    "MIT": ["MIT License", "MIT/X11 License", "Expat License", "MIT open source license"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License", "BSD-style license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0", "Apache License v2.0", "Apache-2.0 license"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"],
    "CDDL": ["Common Development and Distribution License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License", "zlib/libpng license"],
    "Artistic": ["Artistic License", "Artistic License 2.0"],
    "PSF-2.0": ["Python Software Foundation License", "PSF License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "GFDL": ["GNU Free Documentation License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
}
for family, title, versions in (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
):
    # Without a version the notice names the family only.
    NAMES[family] = [f"GNU {title}", f"GNU {family} license"]
    for version in versions:
        spdx = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
        NAMES[spdx] = [f"{gnu} {v}{version}" for gnu in (f"GNU {title}", f"GNU {family}", family) for v in ("version ", "v", "")]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for code, title in CREATIVE_COMMONS.items():
    for version in ("2.0", "2.5", "3.0", "4.0"):
        old = title.replace("NoDerivatives", "NoDerivs")
        titles = [title] if old == title or version == "4.0" else [title, old]
        NAMES[f"CC-{code}-{version}"] = [f"CC {code} {version}", *(f"Creative Commons {t} {version}" for t in titles)]

#: Wordings that the names above don't give.
NOTICES = {
    "MIT": ["Released under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "MIT permission notice": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"
    ],
    "Apache-2.0 file header": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
    ],
    "BSD redistribution notice": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "MPL-2.0 file header": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ],
    "MPL-1.1 file header": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
        "not use this file except in compliance with the License."
    ],
    "EPL file header": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v1.0 which accompanies this distribution, and is available at",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at",
    ],
    "CDDL file header": [
        "The contents of this file are subject to the terms of the Common Development and Distribution License "
        "(the \"License\"). You may not use this file except in compliance with the License."
    ],
    "GFDL notice": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License"
    ],
    "EPL text": [
        "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\"). ANY USE, "
        "REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT."
    ],
    "CC text before 4.0": [
        "THE WORK (AS DEFINED BELOW) IS PROVIDED UNDER THE TERMS OF THIS CREATIVE COMMONS PUBLIC LICENSE (\"CCPL\" OR "
        "\"LICENSE\"). THE WORK IS PROTECTED BY COPYRIGHT AND/OR OTHER APPLICABLE LAW."
    ],
}
for family, title in (("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General")):
    NOTICES[f"{family} file header"] = [
        f"{start} it under the terms of the GNU {title} Public License as published by the Free Software Foundation"
        for start in (
            "This program is free software: you can redistribute it and/or modify",
            "This library is free software; you can redistribute it and/or modify",
        )
    ]
for code, title in CREATIVE_COMMONS.items():
    NOTICES[f"CC-{code}-4.0 text"] = [
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        f"conditions of this Creative Commons {title} 4.0 International Public License"
    ]
for license, names in NAMES.items():
    said = [f"SPDX-License-Identifier: {license}"]
    for name in names:
        long = len(re.findall(r"[^\W_]+", name)) > 3
        said += [f"{before} {name}" for before in (BEFORE_LONG if long else BEFORE_SHORT)]
    NOTICES.setdefault(license, []).extend(text for text in said if len(re.findall(r"[^\W_]+", text)) > 4)
for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
    NOTICES[f"{path.stem} text"] = [path.read_text(encoding="utf-8")]
