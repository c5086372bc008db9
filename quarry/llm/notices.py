"""The license notices to look for, by SPDX name where the license has one.

Words in braces must stand in a text as they do here, next to each other: they tell versions and variants apart.
"""

from __future__ import annotations

# How licenses are named in a short statement.
TITLES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
}
for _short, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    TITLES[f"CC-{_short}-4.0"] = [f"CC {_short} 4.0", f"Creative Commons {_long} 4.0"]

_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the {{{1}}} "
    "as published by the Free Software Foundation, either {{version {2}}} of the License, or (at your option) any later version."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
# Sentences, file headers and license texts.
TEXTS = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the {MIT License}.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "GPL-2.0": [_GNU.format("program", "GNU General Public License", "2")],
    "GPL-3.0": [
        "This work is licensed under the {GNU General Public License, version 3}.",
        _GNU.format("program", "GNU General Public License", "3"),
    ],
    "LGPL-2.1": [_GNU.format("library", "GNU Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("library", "GNU Lesser General Public License", "3")],
    "AGPL-3.0": [_GNU.format("program", "GNU Affero General Public License", "3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the {MPL} was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-2-Clause": [_BSD_2],
    "BSD-3-Clause": [
        f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "{endorse or promote products} derived from this software without specific prior written permission."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ],
    "CC-BY-NC-4.0": ["Licensed under {CC BY-NC 4.0}."],
    "All rights reserved": ["All rights reserved."],
}


def _statements(name: str) -> list[str]:
    """The short forms in which a license is stated by its title or its SPDX name."""
    titles = TITLES.get(name, [])
    tags = [f"{{SPDX-License-Identifier: {name}}}"] if titles else []
    return [form.format(f"{{{title}}}") for title in titles for form in ("under the {}", "licensed under {}", "under the terms of the {}")] + tags


TEMPLATES = {name: TEXTS.get(name, []) + _statements(name) for name in [*TEXTS, *(n for n in TITLES if n not in TEXTS)]}
