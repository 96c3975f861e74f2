"""Further wordings of public licenses, by SPDX identifier: file headers, the terms of short
licenses and the titles that open the texts of long ones."""

_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
          "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. ")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software. " + _AS_IS +
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.")
_BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
          "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
          "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
          "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
          "with the distribution. ")
_BSD_3 = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
          "products derived from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
            "PURPOSE ARE DISCLAIMED.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_END = (" THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
            "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.")
_UNLICENSE = ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
              "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
              "purpose, commercial or non-commercial, and by any means.")


def _gnu(name: str, version: str, title: str, what: str = "program") -> list[str]:
    terms = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
    return [f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.",
            f"{terms} version {version} as published by the Free Software Foundation.",
            f"GNU {name} Version {version}, {title}"]


WORDINGS = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD-2-Clause": [_BSD_2 + _BSD_END],
    "BSD-3-Clause": [_BSD_2 + _BSD_3 + _BSD_END],
    "GPL-2.0": [*_gnu("General Public License", "2", "June 1991"),
                "This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": [_ISC + _ISC_NOTICE + _ISC_END],
    "0BSD": [_ISC + "." + _ISC_END],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [_MIT],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0 1. Definitions"],
    "Unlicense": [_UNLICENSE],
}
