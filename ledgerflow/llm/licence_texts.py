"""Titles, notices and short full texts of common licences, under their SPDX names."""

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""


def _gnu(name: str, short: str, version: str, date: str) -> list[str]:
    return [f"{short} {version}", f"GNU {name} Version {version}, {date}", f"This work is licensed under the GNU {name}, version {version}",
            _GNU_HEADER.format(name=name, version=version)]


#: A reservation of all rights says nothing about the licence if anything else does.
RESERVED = "LicenseRef-Proprietary"

TEMPLATES = {
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3", "19 November 2007") + ["AGPL 3.0"],
    "Apache-2.0": ["Apache 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   "Licensed under the Apache License, Version 2.0",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
                   the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""],
    "BSD-2-Clause": ["BSD 2 Clause", "BSD 2-Clause License", "Use of this source code is governed by a BSD 2-Clause license",
                     _REDISTRIBUTION + _DISCLAIMER],
    "BSD-3-Clause": ["BSD 3 Clause", "BSD 3-Clause License", "Use of this source code is governed by a BSD 3-Clause license",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
                     _REDISTRIBUTION + _NO_ENDORSEMENT + _DISCLAIMER],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International", "Licensed under Creative Commons Attribution CC BY 4.0"],
    "CC-BY-NC-4.0": ["CC BY NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International",
                     "Licensed under Creative Commons Attribution NonCommercial CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["CC BY SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International",
                     "Licensed under Creative Commons Attribution ShareAlike CC BY-SA 4.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
    "GFDL-1.3": _gnu("Free Documentation License", "GFDL", "1.3", "3 November 2008"),
    "GPL-1.0": _gnu("General Public License", "GPL", "1", "February 1989") + ["GPL 1.0"],
    "GPL-2.0": _gnu("General Public License", "GPL", "2", "June 1991") + ["GPL 2.0"],
    "GPL-3.0": _gnu("General Public License", "GPL", "3", "29 June 2007") + ["GPL 3.0"],
    "ISC": ["ISC", "ISC License", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
            hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2", "June 1991") + ["LGPL 2.0"],
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "29 June 2007") + ["LGPL 3.0"],
    "MIT": ["MIT", "The MIT License", "Released under the MIT License",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
            files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
            is furnished to do so, subject to the following conditions:"""],
    "MPL-1.1": ["MPL 1.1", "Mozilla Public License Version 1.1", "Subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License Version 2.0", "Subject to the terms of the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    RESERVED: ["All rights reserved.", "Copyright. All rights reserved.", "Copyright (c) The Authors. All rights reserved."],
}
