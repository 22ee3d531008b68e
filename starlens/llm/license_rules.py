"""Licence signatures: label | priority (1 to 99) | keyword that must be present | pattern over lower-case words.

Labels are SPDX identifiers in lower case, or a family's name where a text does
not say which version it means.  Full grants rank above notices, notices above
titles, and titles above bare tags.
"""

RULES = r"""
mit | 95 | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 90 | copies | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | 80 | mit | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit licen[sc]e
mit | 75 | spdx | spdx license identifier mit
mit | 70 | opensource | opensource org licenses mit(?: license)?(?: php| html)?
mit | 60 | mit | mit licen[sc]e(?: mit)?
mit | 55 | expat | expat licen[sc]e
mit-0 | 85 | mit | mit no attribution(?: license)?
mit-0 | 75 | spdx | spdx license identifier mit 0
x11 | 80 | consortium | except as contained in this notice the name of the x consortium shall not be used
x11 | 60 | x11 | x11 licen[sc]e
isc | 95 | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 75 | spdx | spdx license identifier isc
isc | 60 | isc | isc licen[sc]e
0bsd | 85 | bsd | (?:bsd zero clause|zero clause bsd)(?: license)?
0bsd | 75 | spdx | spdx license identifier 0bsd
apache-2.0 | 95 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | 85 | apache | apache license version 2 0(?: january 2004)?
apache-2.0 | 80 | apache | apache licen[sc]e (?:v|v ?2|2)(?: 0)?
apache-2.0 | 75 | spdx | spdx license identifier apache 2 0
apache-2.0 | 70 | apache | apache org licenses license 2 0(?: txt| html)?
apache-1.1 | 85 | apache | apache software license version 1 1
apache-1.1 | 75 | spdx | spdx license identifier apache 1 1
apache-1.0 | 75 | spdx | spdx license identifier apache 1 0
apache | 60 | apache | apache (?:software )?licen[sc]e
bsd-4-clause | 90 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause | 75 | spdx | spdx license identifier bsd 4 clause
bsd-4-clause | 70 | bsd | (?:original|4 clause|four clause) bsd licen[sc]e
bsd-3-clause | 90 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | 75 | spdx | spdx license identifier bsd 3 clause
bsd-3-clause | 70 | bsd | (?:new|modified|revised|3 clause|three clause) bsd licen[sc]e
bsd-3-clause | 70 | bsd | bsd 3 clause(?: license)?
bsd-2-clause | 75 | spdx | spdx license identifier bsd 2 clause
bsd-2-clause | 70 | bsd | (?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e
bsd-2-clause | 70 | bsd | bsd 2 clause(?: license)?
bsd | 85 | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | 55 | bsd | bsd(?: style| type)? licen[sc]e
gpl-2.0-or-later | 95 | gnu | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-2.0-or-later | 75 | spdx | spdx license identifier gpl 2 0 or later
gpl-2.0-only | 75 | spdx | spdx license identifier gpl 2 0(?: only)?
gpl-2.0 | 80 | general | gnu general public license (?:version |v ?)2(?: 0)?(?: june 1991)?
gpl-2.0 | 70 | gpl | (?:gnu )?gpl (?:version )?v?2(?: 0)?
gpl-2.0 | 70 | gnu | gnu org licenses (?:old licenses )?gpl 2 0(?: en)?(?: txt| html)?
gpl-3.0-or-later | 95 | gnu | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0-or-later | 75 | spdx | spdx license identifier gpl 3 0 or later
gpl-3.0-only | 75 | spdx | spdx license identifier gpl 3 0(?: only)?
gpl-3.0 | 80 | general | gnu general public license (?:version |v ?)3(?: 0)?(?: 29 june 2007)?
gpl-3.0 | 70 | gpl | (?:gnu )?gpl (?:version )?v?3(?: 0)?
gpl-3.0 | 70 | gnu | gnu org licenses gpl 3 0(?: en)?(?: txt| html)?
gpl | 60 | general | (?:gnu )?general public licen[sc]e
gpl | 50 | gpl | gnu gpl
gpl-classpath-exception | 85 | classpath | (?:gpl with |the )?classpath exception
lgpl-2.1-or-later | 95 | lesser | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-2.1 | 85 | lesser | gnu lesser general public license (?:version |v ?)2 1(?: february 1999)?
lgpl-2.1 | 75 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-2.1 | 70 | lgpl | (?:gnu )?lgpl (?:version )?v?2 1
lgpl-2.0 | 85 | library | gnu library general public license(?: version 2(?: 0)?)?
lgpl-3.0-or-later | 95 | lesser | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-3.0 | 85 | lesser | gnu lesser general public license (?:version |v ?)3(?: 0)?
lgpl-3.0 | 75 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
lgpl-3.0 | 70 | lgpl | (?:gnu )?lgpl (?:version )?v?3(?: 0)?
lgpl | 70 | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl | 50 | lgpl | (?:gnu )?lgpl
agpl-3.0-or-later | 95 | affero | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0 | 85 | affero | gnu affero general public license (?:version |v ?)3(?: 0)?
agpl-3.0 | 75 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
agpl-3.0 | 70 | agpl | (?:gnu )?agpl (?:version )?v?3(?: 0)?
agpl | 70 | affero | (?:gnu )?affero general public licen[sc]e
agpl | 50 | agpl | (?:gnu )?agpl
gfdl-1.3 | 85 | documentation | gnu free documentation license version 1 3(?: or any later version)?
gfdl-1.2 | 85 | documentation | gnu free documentation license version 1 2(?: or any later version)?
gfdl | 70 | documentation | (?:gnu )?free documentation licen[sc]e
gfdl | 50 | gfdl | (?:gnu )?gfdl
mpl-2.0 | 95 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 80 | mozilla | mozilla public license (?:version |v ?)2 0
mpl-2.0 | 75 | spdx | spdx license identifier mpl 2 0
mpl-2.0 | 70 | mozilla | mozilla org mpl 2 0
mpl-1.1 | 80 | mozilla | mozilla public license (?:version |v ?)1 1
mpl-1.1 | 75 | spdx | spdx license identifier mpl 1 1
mpl | 60 | mozilla | mozilla public licen[sc]e
epl-2.0 | 85 | eclipse | eclipse public license (?:version |v ?)?2 0
epl-2.0 | 75 | spdx | spdx license identifier epl 2 0
epl-1.0 | 85 | eclipse | eclipse public license (?:version |v ?)?1 0
epl-1.0 | 75 | spdx | spdx license identifier epl 1 0
epl | 60 | eclipse | eclipse public licen[sc]e
edl-1.0 | 80 | eclipse | eclipse distribution license (?:version |v ?)?1 0
cddl-1.1 | 85 | cddl | common development and distribution license cddl version 1 1
cddl-1.0 | 75 | spdx | spdx license identifier cddl 1 0
cddl | 70 | common | common development and distribution licen[sc]e
cddl | 50 | cddl | cddl(?: license)?
cpl-1.0 | 80 | common | common public license(?: version)? 1 0
eupl-1.2 | 85 | european | european union public licen[sc]e(?: eupl)?(?: version| v)? 1 2
eupl-1.2 | 75 | spdx | spdx license identifier eupl 1 2
eupl | 65 | european | european union public licen[sc]e
bsl-1.0 | 90 | boost | boost software license version 1 0(?: august 17th 2003)?
bsl-1.0 | 75 | spdx | spdx license identifier bsl 1 0
bsl-1.0 | 60 | boost | boost (?:software )?licen[sc]e
busl-1.1 | 85 | business | business source license(?: version)? 1 1
busl-1.1 | 75 | spdx | spdx license identifier busl 1 1
sspl-1.0 | 85 | server | server side public license(?: version 1)?
elastic-2.0 | 80 | elastic | elastic license(?: version)? 2 0
zlib | 90 | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | 75 | spdx | spdx license identifier zlib
zlib | 60 | zlib | zlib(?: libpng)? licen[sc]e
libpng | 60 | libpng | libpng licen[sc]e
unlicense | 95 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 75 | spdx | spdx license identifier unlicense
unlicense | 60 | unlicense | unlicense(?: org)?
wtfpl | 80 | what | do what the fuck you want to public license
wtfpl | 60 | wtfpl | wtfpl(?: license)?
artistic-2.0 | 85 | artistic | artistic license (?:version )?2 0
artistic-2.0 | 75 | spdx | spdx license identifier artistic 2 0
artistic-1.0 | 85 | artistic | artistic license (?:version )?1 0
artistic | 60 | artistic | artistic licen[sc]e
python-2.0 | 85 | python | python software foundation license(?: version 2)?
python-2.0 | 60 | psf | psf licen[sc]e(?: agreement)?
ruby | 60 | ruby | ruby(?: s)? licen[sc]e
php-3.01 | 85 | php | php license version 3 01
php | 60 | php | php licen[sc]e
openssl | 60 | openssl | openssl licen[sc]e
ms-pl | 80 | microsoft | microsoft public license(?: ms pl)?
ms-rl | 80 | microsoft | microsoft reciprocal license(?: ms rl)?
ncsa | 80 | ncsa | (?:university of illinois )?ncsa open source license
upl-1.0 | 80 | universal | universal permissive license(?: upl)?(?: version| v)? 1 0
afl-3.0 | 80 | academic | academic free license(?: version| v)? 3 0
osl-3.0 | 80 | open | open software license(?: version| v)? 3 0
ecl-2.0 | 80 | educational | educational community license(?: version)? 2 0
postgresql | 60 | postgresql | postgresql licen[sc]e
vim | 60 | vim | vim licen[sc]e
ofl-1.1 | 90 | sil | sil open font license(?: version| v)? 1 1
ofl-1.1 | 75 | spdx | spdx license identifier ofl 1 1
ofl | 65 | font | (?:sil )?open font licen[sc]e
odbl-1.0 | 80 | database | open (?:data commons open )?database license(?: odbl)?(?: version| v)?(?: 1 0)?
odc-by-1.0 | 80 | attribution | open data commons attribution licen[sc]e
pddl-1.0 | 80 | public | (?:open data commons )?public domain dedication and license
cc0-1.0 | 85 | cc0 | (?:creative commons )?cc0 1 0(?: universal)?
cc0-1.0 | 75 | spdx | spdx license identifier cc0 1 0
cc0-1.0 | 70 | publicdomain | creativecommons org publicdomain zero 1 0
cc0-1.0 | 50 | cc0 | (?:creative commons )?cc0
cc-by-nc-nd-4.0 | 85 | commercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)? 4 0(?: international)?(?: public)?(?: license)?
cc-by-nc-sa-4.0 | 85 | share | creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: public)?(?: license)?
cc-by-nc-4.0 | 84 | commercial | creative commons attribution non ?commercial 4 0(?: international)?(?: public)?(?: license)?
cc-by-nd-4.0 | 84 | deriv | creative commons attribution no ?deriv(?:ative)?s 4 0(?: international)?(?: public)?(?: license)?
cc-by-sa-4.0 | 84 | share | creative commons attribution share ?alike 4 0(?: international)?(?: public)?(?: license)?
cc-by-sa-3.0 | 84 | share | creative commons attribution share ?alike 3 0(?: unported)?(?: license)?
cc-by-4.0 | 83 | attribution | creative commons attribution 4 0(?: international)?(?: public)?(?: license)?
cc-by-3.0 | 83 | attribution | creative commons attribution 3 0(?: unported)?(?: license)?
cc-by-nc-nd | 70 | creativecommons | creativecommons org licenses by nc nd(?: [1-4] 0)?
cc-by-nc-sa | 70 | creativecommons | creativecommons org licenses by nc sa(?: [1-4] 0)?
cc-by-nc | 69 | creativecommons | creativecommons org licenses by nc(?: [1-4] 0)?
cc-by-nd | 69 | creativecommons | creativecommons org licenses by nd(?: [1-4] 0)?
cc-by-sa | 69 | creativecommons | creativecommons org licenses by sa(?: [1-4] 0)?
cc-by | 68 | creativecommons | creativecommons org licenses by(?: [1-4] 0)?
cc-by-nc-nd | 60 | cc | cc by nc nd(?: [1-4] 0)?
cc-by-nc-sa | 60 | cc | cc by nc sa(?: [1-4] 0)?
cc-by-nc | 59 | cc | cc by nc(?: [1-4] 0)?
cc-by-nd | 59 | cc | cc by nd(?: [1-4] 0)?
cc-by-sa | 59 | cc | cc by sa(?: [1-4] 0)?
cc-by | 58 | cc | cc by(?: [1-4] 0)?
creative-commons | 45 | creative | (?:a )?creative commons licen[sc]e
llama-community | 80 | llama | llama (?:[234](?: [0-9])? )?community license(?: agreement)?
openrail | 80 | responsible | (?:creativeml )?open responsible ai licen[sc]e
openrail | 60 | openrail | (?:creativeml |bigscience )?openrail(?: m)?
public-domain | 60 | public | (?:released|placed|dedicated) (?:in|into|to) the public domain
proprietary | 70 | proprietary | proprietary and confidential
proprietary | 70 | unauthorized | unauthorized copying of this (?:file|software|document)(?: via any medium)? is strictly prohibited
proprietary | 65 | software | commercial software license agreement
all-rights-reserved | 30 | rights | all rights reserved
custom-license | 20 | license | see (?:the )?license(?: txt| md)?(?: file)? for (?:details|more information|license details)
"""
