"""Text templates for common licenses and license notices. A match must contain the words in braces."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text template used to detect a license. ``license`` is the SPDX identifier, if one exists."""

    license: str
    text: str


_MIT_TEXT = """
Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of {source code} must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in {binary form} must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} products
derived from this software without specific prior written permission.
"""
_APACHE_TEXT = """
Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_MOZILLA_TEXT = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_TEXT = """
This is free and {unencumbered} software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

# The names and versions of the GNU licenses, and the conditions of the Creative Commons licenses.
_GNU_TITLES = {
    "GPL-2.0": "{GNU General} Public License%s version {2}",
    "GPL-3.0": "{GNU General} Public License%s version {3}",
    "LGPL-2.1": "{GNU Lesser} General Public License%s version {2.1}",
    "LGPL-3.0": "{GNU Lesser} General Public License%s version {3}",
    "AGPL-3.0": "{GNU Affero} General Public License%s version {3}",
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_NOTICE_PREFIX = (
    "is free software: you can redistribute it and/or modify it under the terms of the "
)
_GNU_PUBLISHER_CLAUSE = " as published by the Free Software Foundation, either"

COMMON_LICENSES = (
    Template("MIT", _MIT_TEXT),
    Template("MIT", "under the {MIT} License"),
    Template("ISC", _ISC_TEXT),
    Template("ISC", "under the {ISC} License"),
    Template("BSD-2-Clause", _BSD_TEXT),
    Template("BSD-2-Clause", "under the {BSD 2}-Clause License"),
    Template("BSD-3-Clause", _BSD_TEXT + _BSD_THIRD_CLAUSE),
    Template("BSD-3-Clause", "under the {BSD 3}-Clause License"),
    Template("Apache-2.0", _APACHE_TEXT),
    Template("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}"),
    Template("MPL-2.0", _MOZILLA_TEXT),
    Template("Unlicense", _UNLICENSE_TEXT),
    *(
        Template(
            name, _GNU_NOTICE_PREFIX + title % _GNU_PUBLISHER_CLAUSE + " of the License"
        )
        for name, title in _GNU_TITLES.items()
    ),
    *(
        Template(name, "licensed under the " + title % ",")
        for name, title in _GNU_TITLES.items()
    ),
    *(
        Template(f"CC-{code}-4.0", f"Licensed under {{CC {code} 4.0}}")
        for code in _CREATIVE_COMMONS
    ),
    *(
        Template(
            f"CC-{code}-4.0",
            f"licensed under a Creative Commons {{{title} 4.0}} International License",
        )
        for code, title in _CREATIVE_COMMONS.items()
    ),
    Template("CC0-1.0", "{CC0} 1.0 Universal Public Domain Dedication"),
    Template("all-rights-reserved", "{All rights reserved}"),
)
