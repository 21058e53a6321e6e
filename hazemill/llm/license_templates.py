"""Text templates for common public licenses and license notices."""

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier, one variant of its text, and the words a match must contain."""

    license: str
    text: str
    required: str = ""


# Common prefixes of one-line license notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# License names used in one-line notices. The required words distinguish similar licenses.
_NAME_TEMPLATES = [
    LicenseTemplate("MIT", "the MIT License", "MIT"),
    LicenseTemplate("ISC", "the ISC License", "ISC"),
    LicenseTemplate("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    LicenseTemplate("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    *(
        LicenseTemplate(f"BSD-{n}-Clause", f"the BSD {n}-Clause License", f"BSD {n}")
        for n in (2, 3)
    ),
    *(
        LicenseTemplate(
            spdx_id,
            f"the GNU {variant}General Public License, version {version}",
            f"GNU {variant}{version}",
        )
        for spdx_id, variant, version in (
            ("GPL-2.0", "", "2"),
            ("GPL-3.0", "", "3"),
            ("LGPL-2.1", "Lesser ", "2.1"),
            ("LGPL-3.0", "Lesser ", "3"),
            ("AGPL-3.0", "Affero ", "3"),
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{terms}-{version}", f"CC {terms} {version}", f"CC {terms} {version}"
        )
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0", "CC0"),
]

# SPDX suffixes for the optional Creative Commons terms, whose spelling varies between versions.
_CC_COMMERCIAL_SUFFIXES = {"": "", "-NonCommercial": "-NC", "-Non-Commercial": "-NC"}
_CC_DERIVATIVE_SUFFIXES = {
    "": "",
    **dict.fromkeys(("-ShareAlike", "-Share Alike"), "-SA"),
    **dict.fromkeys(("-NoDerivs", "-No Derivs", "-No Derivative Works"), "-ND"),
    **dict.fromkeys(("-NoDerivatives", "-No Derivatives"), "-ND"),
}

# Full Creative Commons names match without a notice prefix, but every word is required.
_CC_NAMES = {
    f"Creative Commons Attribution{commercial}{derivative} {version}": (
        f"CC-BY{_CC_COMMERCIAL_SUFFIXES[commercial]}{_CC_DERIVATIVE_SUFFIXES[derivative]}-{version}"
    )
    for commercial, derivative, version in product(
        _CC_COMMERCIAL_SUFFIXES,
        _CC_DERIVATIVE_SUFFIXES,
        ("1.0", "2.0", "2.5", "3.0", "4.0"),
    )
} | {"Creative Commons Zero": "CC0-1.0", "Creative Commons CC0": "CC0-1.0"}

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_BSD_TWO_CLAUSES = (
    f"{_BSD_GRANT}: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

# License grant paragraphs and file headers, in their published wording.
_PARAGRAPH_TEMPLATES = [
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        "Mozilla",
    ),
    *(
        LicenseTemplate(
            spdx_id,
            f"This {work_type} is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {variant}General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later "
            "version.",
            f"GNU {variant}{version}",
        )
        for spdx_id, variant, version in (
            ("GPL-2.0", "", "2"),
            ("GPL-3.0", "", "3"),
            ("LGPL-2.0", "Library ", "2"),
            ("LGPL-2.0", "Lesser ", "2"),
            ("LGPL-2.1", "Lesser ", "2.1"),
            ("LGPL-3.0", "Lesser ", "3"),
            ("AGPL-3.0", "Affero ", "3"),
        )
        for work_type in ("program", "library")
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} 3. {_BSD_ENDORSEMENT}", "endorse"
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        f"{_BSD_TWO_CLAUSES} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}",
        "advertising endorse",
    ),
    LicenseTemplate("LicenseRef-BSD", _BSD_GRANT),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

TEMPLATES = (
    *(
        template._replace(text=f"{prefix} {template.text}")
        for template in _NAME_TEMPLATES
        for prefix in _NOTICE_PREFIXES
    ),
    *(LicenseTemplate(spdx_id, name, name) for name, spdx_id in _CC_NAMES.items()),
    *_PARAGRAPH_TEMPLATES,
)
