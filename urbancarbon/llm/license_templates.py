"""License texts and notices in template markup, by label.

``<<beginOptional>>`` to ``<<endOptional>>`` encloses wording that may be missing.  ``<<var;name=...;original=...;match=...>>``
stands for wording that may be replaced by anything that its ``match`` pattern accepts.  All else has to be there word by word,
whatever its case and punctuation.
"""

TEMPLATES = {
    "mit": """
<<beginOptional>>MIT License<<endOptional>> <<var;name="copyright";original="Copyright (c) <year> <copyright holders>";match=".{0,1000}">>
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name="software";original="this software and associated documentation files";match="this software and associated documentation files|this source file">>
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name="holders";original="THE AUTHORS OR COPYRIGHT HOLDERS";match=".{1,300}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
""",
    "isc": """
<<beginOptional>>ISC License<<endOptional>> <<var;name="copyright";original="Copyright (c) <year> <owner>";match=".{0,1000}">>
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="author";original="THE AUTHOR";match=".{1,300}">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name="liable";original="THE AUTHOR";match=".{1,300}">>
BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
OR PERFORMANCE OF THIS SOFTWARE.
""",
    "bsd": """
<<var;name="copyright";original="Copyright (c) <year> <owner>. All rights reserved.";match=".{0,1000}">>
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
<<beginOptional>><<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="organization";original="the copyright holder";match=".{1,300}">>
nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.<<endOptional>>
THIS SOFTWARE IS PROVIDED BY <<var;name="holders";original="THE COPYRIGHT HOLDERS AND CONTRIBUTORS";match=".{1,300}">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
""",
    "gpl-or-later": """
<<beginOptional>>This program<<endOptional>> is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version <<var;name="version";original="3";match="[123]">>
of the License, or (at your option) any later version.
""",
    "gpl-notice": """
licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>>,
version <<var;name="version";original="3";match="[123]">><<beginOptional>>.0<<endOptional>>
""",
    "apache-2.0": """
Licensed under the <<beginOptional>>terms of the<<endOptional>> Apache License, Version 2.0
<<beginOptional>>(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at<<endOptional>>
""",
    "mit-notice": """
under the <<beginOptional>>terms of the<<endOptional>> MIT License
""",
    "mpl-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
this file, You can obtain one at <<beginOptional>>https://<<endOptional>> <<beginOptional>>http://<<endOptional>> mozilla.org/MPL/2.0/.
""",
    "cc-by-4.0": """
under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY 4.0
""",
    "cc-by-sa-4.0": """
under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY-SA 4.0
""",
    "cc-by-nc-4.0": """
under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY-NC 4.0
""",
}
