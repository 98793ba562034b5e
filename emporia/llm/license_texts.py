"""Texts by which common licenses are granted: standard notices, file headers and short license texts."""

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

_BSD_TWO = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THREE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_GNU_HEADER = """{it} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
Free Software Foundation; either version {version} of the License, or (at your option) any later version. {it} is distributed in the hope
that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
PURPOSE. See the GNU {name} for more details."""

_GNU_TITLE = """GNU {name} Version {version} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute
verbatim copies of this license document, but changing it is not allowed."""


def _gnu(name: str, version: str, date: str, it: str = "This program") -> list[str]:
    return [_GNU_HEADER.format(it=it, name=name, version=version), _GNU_TITLE.format(name=name, version=f"{version}, {date}"),
            f"Licensed under the GNU {name}, version {version}"]


#: Notices by license. In those of under 20 words, names and numbers may not be missing.
NOTICES: dict[str, list[str]] = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND
DISTRIBUTION 1. Definitions.""",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License"],
    "BSD-2-Clause": [_BSD_TWO],
    "BSD-3-Clause": [f"{_BSD_TWO} {_BSD_THREE}"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": [*_gnu("General Public License", "2", "June 1991"),
                "This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": [*_gnu("General Public License", "3", "29 June 2007"),
                "This work is licensed under the GNU General Public License, version 3"],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.""", "Released under the ISC License"],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "This library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "This library"),
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. {_WARRANTY}""",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["""This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""],
    "Zlib": ["""This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely"""],
    "reserved": ["All rights reserved"],
}
