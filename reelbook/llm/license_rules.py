"""Rules for detecting licences and rights statements.

Patterns match whole words in normalised text, where A-Z are lowercased and each run of ASCII punctuation and whitespace
is collapsed to one space. For example, "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Each rule line has a label, a keyword
that every match contains as a whole word, and the pattern. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


# Excerpts from licence texts and their standard notices.
_LICENSE_TEXT_RULES = r"""
mit             hereby          permission is hereby granted free of charge to any person obtaining a copy
mit             substantial     this permission notice shall be included in all copies or substantial portions
bsl-1.0         hereby          permission is hereby granted free of charge to any person or organization obtaining
ofl-1.1         hereby          hereby granted free of charge to any person obtaining a copy of the font software
ofl-1.1         font            neither the font software nor any of its individual components
isc             hereby          this software for any purpose with or without fee is hereby granted provided that
0bsd            hereby          for any purpose with or without fee is hereby granted the software is provided
hpnd            hereby          its documentation for any purpose (and without fee is hereby granted|is hereby granted)
x11             consortium      the name of the x consortium shall not be used in advertising
json            evil            the software shall be used for good not evil
bsd             redistribution  redistribution and use in source and binary forms with or without modification
bsd             redistributions redistributions (of source code must retain|in binary form must reproduce) the above
bsd-3-clause    endorse         be used to endorse or promote products derived from this software
bsd-4-clause    mentioning      all advertising materials mentioning features or use of this software
apache-2.0      compliance      you may not use this file except in compliance with the licen[sc]e
apache-2.0      asf             licensed to the apache software foundation asf under one or more contributor
apache-1.1      apache          this product includes software developed by the apache software foundation
gpl             redistribute    redistribute it and or modify it under the terms of the gnu general public licen[sc]e
gpl             gnu             you should have received a copy of the gnu general public licen[sc]e
gpl-2.0         licenses        the licenses for most software are designed to take away your freedom
gpl-3.0         copyleft        is a free copyleft license for software and other kinds of works the licenses
lgpl            gnu             you should have received a copy of the gnu (lesser|library) general public licen[sc]e
agpl-3.0        cooperation     cooperation with the community in the case of network server software
gfdl            invariant       with no invariant sections (with )?no front cover texts
classpath       independent     give you permission to link this library with independent modules
fsfap           royalty         are permitted in any medium without royalty provided the copyright notice
fsful           unlimited       the free software foundation gives unlimited permission to copy
mpl-2.0         mpl             if a copy of the mpl was not distributed with this file
mpl-2.0         incompatible    this source code form is incompatible with secondary licenses
epl             accompanying    the accompanying materials are made available under the terms of the eclipse
cddl            cddl            cddl header (start|end)
zlib            misrepresented  the origin of this software must not be misrepresented
zlib            plainly         altered source versions must be plainly marked as such
unlicense       unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0         waived          has waived all copyright and related or neighbou?ring rights
beerware        beer            you can buy me a beer in return
blessing        blessing        in place of a legal notice here is a blessing
artistic        perl            under the same terms as (the )?perl( 5)?( programming language system)? itself
openssl         openssl         this product includes software developed by the openssl project
php             php             this product includes php( software)? freely available from
postgresql      hereby          without fee and without a written agreement is hereby granted
ogl-uk          sector          contains public sector information licensed under the open government licence
us-government   copyright       (government|employees) (\S+ ){0,12}(is|are) not subject to copyright
gutenberg       ebook           this ebook is for the use of anyone anywhere
reserved        reproduced      no part of this (\S+ ){1,2}may be (\S+ ){0,3}reproduced
reserved        rewritten       may not be published broadcast rewritten or redistributed
proprietary     prohibited      unauthori[sz]ed (copying|reproduction|distribution) (\S+ ){0,8}is (strictly )?prohibited
proprietary     sold            (software|product) is licensed not sold
no-ai-training  train           may not be used to train (\S+ ){0,2}(ai|artificial intelligence|machine learning)
no-ai-training  mining          text and data mining (\S+ ){0,6}(is prohibited|is not permitted|are reserved)
"""

# Licence URLs.
_URL_RULES = r"""
cc-by           creativecommons creativecommons org licenses by \d \d
cc-by-sa        creativecommons creativecommons org licenses by sa
cc-by-nd        creativecommons creativecommons org licenses by nd
cc-by-nc        creativecommons creativecommons org licenses by nc
cc-by-nc-sa     creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd     creativecommons creativecommons org licenses by (nc nd|nd nc)
cc0-1.0         creativecommons creativecommons org publicdomain zero
public-domain   creativecommons creativecommons org (publicdomain mark|licenses publicdomain)
apache-2.0      apache          apache org licenses license 2 0
mit             opensource      opensource org licenses? mit
bsd-2-clause    opensource      opensource org licenses? bsd 2 clause
bsd-3-clause    opensource      opensource org licenses? bsd 3 clause
isc             opensource      opensource org licenses? isc
gpl             gnu             gnu org (licenses|copyleft) gpl (html|txt)
lgpl            gnu             gnu org (licenses lgpl|copyleft lesser) (html|txt)
agpl            gnu             gnu org licenses agpl (html|txt)
gfdl            gnu             gnu org (licenses|copyleft) fdl
mpl-2.0         mozilla         mozilla org (en us )?mpl 2 0
epl-1.0         eclipse         eclipse org legal epl v10
epl-2.0         eclipse         eclipse org legal epl (2 0|v20)
bsl-1.0         boost           boost org license 1 0 txt
unlicense       unlicense       unlicense org
wtfpl           wtfpl           wtfpl net
odbl-1.0        opendatacommons opendatacommons org licenses odbl
odc-by-1.0      opendatacommons opendatacommons org licenses by
pddl-1.0        opendatacommons opendatacommons org licenses pddl
ofl-1.1         sil             scripts sil org ofl
lppl            latex           latex project org lppl
w3c             w3              w3 org consortium legal (\d+ )?copyright software
"""

# Licence names that include a version or variant.
_EXACT_NAME_RULES = r"""
gpl-1.0         general         (gnu )?general public licen[sc]e (gpl )?(version |v ?)1( 0)?
gpl-2.0         general         (gnu )?general public licen[sc]e (gpl )?(version |v ?)2( 0)?
gpl-3.0         general         (gnu )?general public licen[sc]e (gpl )?(version |v ?)3( 0)?
gpl-2.0         foundation      gnu general public licen[sc]e as published by the \S+ \S+ foundation (either )?version 2
gpl-3.0         foundation      gnu general public licen[sc]e as published by the \S+ \S+ foundation (either )?version 3
gpl-2.0         gpl             (gnu )?gpl (version |v ?)?2( 0)?( only)?
gpl-3.0         gpl             (gnu )?gpl (version |v ?)?3( 0)?( only)?
gpl-2.0+        gpl             (gnu )?gpl (version |v ?)?2( 0)? or (any )?later
gpl-3.0+        gpl             (gnu )?gpl (version |v ?)?3( 0)? or (any )?later
gpl-2.0         gplv2           (gnu )?gplv2
gpl-3.0         gplv3           (gnu )?gplv3
lgpl-2.0        general         (gnu )?library general public licen[sc]e (version |v ?)2( 0)?
lgpl-2.1        lesser          (gnu )?lesser general public licen[sc]e (lgpl )?(version |v ?)2 1
lgpl-3.0        lesser          (gnu )?lesser general public licen[sc]e (lgpl )?(version |v ?)3( 0)?
lgpl-2.0        lgpl            (gnu )?lgpl (version |v ?)?2 0
lgpl-2.1        lgpl            (gnu )?lgpl (version |v ?)?2 1
lgpl-3.0        lgpl            (gnu )?lgpl (version |v ?)?3( 0)?
lgpl-2.1        lgplv2          (gnu )?lgplv2 1
lgpl-3.0        lgplv3          (gnu )?lgplv3
agpl-3.0        affero          (gnu )?affero general public licen[sc]e (agpl )?(version |v ?)3( 0)?
agpl-3.0        agpl            (gnu )?agpl (version |v ?)?3( 0)?
agpl-3.0        agplv3          (gnu )?agplv3
gfdl-1.2        gnu             gnu free documentation licen[sc]e (version |v ?)1 2
gfdl-1.3        gnu             gnu free documentation licen[sc]e (version |v ?)1 3
gfdl-1.2        gfdl            gfdl (version |v ?)?1 2
gfdl-1.3        gfdl            gfdl (version |v ?)?1 3
apache-1.1      apache          apache (software )?licen[sc]e (version |v ?)?1 1
apache-2.0      apache          apache (software )?licen[sc]e (version |v ?)?2( 0)?
apache-2.0      apache          (identifier|licen[sc]e|licencia|lizenz|under( the)?) apache (v ?)?2( 0)?
apache-2.0      apache          apache (v ?)?2( 0)? (licen[sc]ed?|lizenz)
llvm-exception  llvm            with llvm exceptions?
mit-0           mit             mit (no attribution|0 licen[sc]e)|identifier mit 0
bsd-2-clause    bsd             bsd (2|two) clause( simplified)?( licen[sc]e)?
bsd-2-clause    bsd             ((2|two) clause|simplified) bsd( licen[sc]e)?
bsd-2-clause    freebsd         freebsd licen[sc]e
bsd-3-clause    bsd             bsd (3|three) clause( new or revised)?( licen[sc]e)?
bsd-3-clause    bsd             (3|three) clause bsd( licen[sc]e)?|(new|revised|modified) bsd licen[sc]e
bsd-4-clause    bsd             bsd (4|four) clause|((4|four) clause|original) bsd licen[sc]e
0bsd            bsd             (bsd zero clause|zero clause bsd)( licen[sc]e)?
0bsd            0bsd            0bsd
mpl-1.1         mozilla         mozilla public licen[sc]e (version |v ?)?1 1
mpl-2.0         mozilla         mozilla public licen[sc]e (version |v ?)?2( 0)?
mpl-1.1         mpl             mpl (v ?)?1 1
mpl-2.0         mpl             mpl (v ?)?2 0
epl-1.0         eclipse         eclipse public licen[sc]e (version |v ?)?1 0
epl-2.0         eclipse         eclipse public licen[sc]e (version |v ?)?2 0
epl-1.0         epl             (identifier|licen[sc]e|under( the)?) epl 1 0
epl-2.0         epl             (identifier|licen[sc]e|under( the)?) epl 2 0
cddl-1.0        cddl            cddl (version |v ?)?1 0
cddl-1.1        cddl            cddl (version |v ?)?1 1
eupl-1.1        eupl            eupl (version |v ?)?1 1
eupl-1.2        eupl            eupl (version |v ?)?1 2
artistic-1.0    artistic        artistic (licen[sc]e )?(version |v ?)?1 0
artistic-2.0    artistic        artistic (licen[sc]e )?(version |v ?)?2 0
cecill-b        cecill          cecill b
cecill-c        cecill          cecill c
cecill-2.1      cecill          cecill (version |v ?)?2 1
cc-by-2.0       cc              cc by 2 0
cc-by-2.5       cc              cc by 2 5
cc-by-3.0       cc              cc by 3 0
cc-by-4.0       cc              cc by 4 0
cc-by-sa-2.0    cc              cc by sa 2 0
cc-by-sa-2.5    cc              cc by sa 2 5
cc-by-sa-3.0    cc              cc by sa 3 0
cc-by-sa-4.0    cc              cc by sa 4 0
cc-by-nd-3.0    cc              cc by nd 3 0
cc-by-nd-4.0    cc              cc by nd 4 0
cc-by-nc-2.0    cc              cc by nc 2 0
cc-by-nc-3.0    cc              cc by nc 3 0
cc-by-nc-4.0    cc              cc by nc 4 0
cc-by-nc-sa-2.0 cc              cc by nc sa 2 0
cc-by-nc-sa-3.0 cc              cc by nc sa 3 0
cc-by-nc-sa-4.0 cc              cc by nc sa 4 0
cc-by-nc-nd-2.0 cc              cc by nc nd 2 0
cc-by-nc-nd-3.0 cc              cc by nc nd 3 0
cc-by-nc-nd-4.0 cc              cc by nc nd 4 0
cc-by-3.0       attribution     creative commons attribution (licen[sc]e )?3 0|attribution 3 0 unported
cc-by-4.0       attribution     creative commons attribution (licen[sc]e )?4 0|attribution 4 0 international
cc-by-sa-3.0    attribution     (creative commons )?attribution share ?alike (licen[sc]e )?3 0
cc-by-sa-4.0    attribution     (creative commons )?attribution share ?alike (licen[sc]e )?4 0
cc-by-nd-4.0    attribution     (creative commons )?attribution no ?derivatives 4 0
cc-by-nc-4.0    attribution     (creative commons )?attribution non ?commercial 4 0
cc-by-nc-sa-4.0 attribution     (creative commons )?attribution non ?commercial share ?alike 4 0
cc-by-nc-nd-4.0 attribution     (creative commons )?attribution non ?commercial no ?derivatives 4 0
cc0-1.0         cc0             cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0         commons         creative commons (cc )?zero
dl-de-by-2.0    datenlizenz     datenlizenz deutschland namensnennung
dl-de-zero-2.0  datenlizenz     datenlizenz deutschland zero
cdla-permissive permissive      (cdla|community data licen[sc]e agreement) permissive
cdla-sharing    sharing         (cdla|community data licen[sc]e agreement) sharing
polyform-nc     polyform        polyform noncommercial
polyform-shield polyform        polyform shield
elastic-2.0     elastic         elastic licen[sc]e (version |v ?)?2( 0)?
mulanpsl-2.0    mulan           mulan (psl|permissive software licen[sc]e) (version |v ?)2
"""

# Names of licences and licence families, and standard rights-reserved notices.
_NAME_RULES = r"""
cc-by           cc              cc by
gpl             general         general public license
reserved        reserved        all rights reserved
gpl             general         gnu general public licen[sc]e|general public licence
gpl             gpl             (gnu|under( the)?) gpl|gpl licen[sc]ed?
gpl             publique        licence publique générale gnu
gpl             pública         licencia pública general (de )?gnu
lgpl            general         (gnu )?(lesser|library) general public licen[sc]e
lgpl            lgpl            (gnu )?lgpl
agpl            affero          (gnu )?affero (general public licen[sc]e|gpl)
agpl            agpl            (gnu )?agpl
gfdl            gnu             gnu (free documentation licen[sc]e|fdl)
gfdl            gfdl            gfdl
classpath       classpath       classpath exception
mit             mit             mit (style |x11 )?licen[sc]ed?
mit             mit             (licen[sc]e( identifier)?|licencia|(licen[sc]ed|released) under( the)?) mit
mit             expat           expat licen[sc]e
apache          apache          apache (software )?licen[sc]ed?
bsd             bsd             bsd (style |like )?(licen[sc]ed?|lizenz)|licen[sc]e bsd
isc             isc             isc licen[sc]ed?|licen[sc]e( identifier)? isc
x11             x11             x11 licen[sc]e
ncsa            ncsa            ncsa open source licen[sc]e
zlib            zlib            zlib (libpng )?licen[sc]e|licen[sc]e( identifier)? zlib
bsl-1.0         boost           boost software licen[sc]e
mpl             mozilla         mozilla public licen[sc]e
npl             netscape        netscape public licen[sc]e
epl             eclipse         eclipse public licen[sc]e
edl-1.0         eclipse         eclipse distribution licen[sc]e
cpl-1.0         license         common public license
ipl-1.0         ibm             ibm public licen[sc]e
cddl            license         common development and distribution license
cpal-1.0        attribution     common public attribution licen[sc]e
eupl            european        european union public licen[sc]e
eupl            eupl            eupl
cecill          cecill          cecill
artistic        artistic        (perl|clarified|under the) artistic licen[sc]e
afl             academic        academic free licen[sc]e
osl             license         open software license
ecl             educational     educational community licen[sc]e
ms-pl           microsoft       microsoft (public|permissive) licen[sc]e
ms-rl           microsoft       microsoft reciprocal licen[sc]e
apsl            apple           apple public source licen[sc]e
upl-1.0         permissive      universal permissive licen[sc]e
psf             python          python software foundation licen[sc]e
php             php             php licen[sc]e
ruby            ruby            ruby licen[sc]e
postgresql      postgresql      postgresql licen[sc]e
openssl         openssl         openssl licen[sc]e
oldap           openldap        openldap public licen[sc]e
zpl             zope            zope public licen[sc]e
sleepycat       sleepycat       sleepycat (public )?licen[sc]e
vim             vim             vim licen[sc]e
lppl            latex           latex project public licen[sc]e
ofl             font            (sil )?open font licen[sc]e
w3c             w3c             w3c (software|document) (and document )?(notice and )?licen[sc]e
unicode         unicode         unicode (inc )?licen[sc]e
blueoak-1.0.0   oak             blue oak model licen[sc]e
unlicense       unlicense       (the|licen[sc]e( identifier)?) unlicense
wtfpl           wtfpl           wtfpl
beerware        license         beer ?ware license
sspl-1.0        server          server side public licen[sc]e
busl-1.1        license         business source license
commons-clause  commons         commons clause
hippocratic     hippocratic     hippocratic licen[sc]e
openrail        openrail        (creativeml |bigscience )?openrail( m)?
odbl-1.0        database        (open data commons )?open database licen[sc]e
odbl-1.0        odbl            odbl
odc-by-1.0      commons         open data commons attribution licen[sc]e
pddl-1.0        dedication      public domain dedication (and )?licen[sc]e
ogl-uk          licence         open government licence
ogl-canada      licence         open government licence canada
etalab          ouverte         licence ouverte
fal             license         free art license
fal             libre           licence art libre
cc-by-sa        cc              cc by sa
cc-by-nd        cc              cc by nd
cc-by-nc        cc              cc by nc
cc-by-nc-sa     cc              cc by nc sa
cc-by-nc-nd     cc              cc by nc nd
cc-by           commons         creative commons (attribution|namensnennung|paternité|atribución|reconocimiento)
cc-by-sa        attribution     (creative commons )?attribution (share ?alike|partage dans les mêmes conditions)
cc-by-nd        attribution     (creative commons )?attribution (no ?deriv(s|atives)|pas de modification)
cc-by-nc        attribution     (creative commons )?attribution (non ?commercial|pas d[ ’]utilisation commerciale)
cc-by-nc-sa     attribution     (creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd     attribution     (creative commons )?attribution non ?commercial no ?deriv(s|atives)
cc-by-sa        namensnennung   (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc        namensnennung   (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd        namensnennung   (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-sa        atribución      (creative commons )?atribución compartir ?igual
cc-by-nc        atribución      (creative commons )?atribución no ?comercial
cc-by-nd        atribución      (creative commons )?atribución sin ?derivadas
public-domain   domain          (released|dedicated|placed) (in|into|to) the public domain|public domain mark
public-domain   reserved        no rights reserved
reserved        vorbehalten     alle rechte vorbehalten
reserved        réservés        tous droits réservés
reserved        reservados      todos (los derechos|os direitos) reservados
reserved        riservati       tutti i diritti (sono )?riservati
reserved        voorbehouden    alle rechten voorbehouden
reserved        zastrzeżone     wszelkie prawa zastrzeżone
reserved        защищены        [Вв]се права защищены
proprietary     proprietary     proprietary and confidential|confidential and proprietary
proprietary     agreement       end user licen[sc]e agreement
"""

# Phrases that suggest usage terms without naming a specific licence.
_HINT_RULES = r"""
cc              commons         creative commons
cc              reserved        some rights reserved
public-domain   domain          (work|file|text|image|code) is in the public domain
public-domain   gemeinfrei      ist gemeinfrei
public-domain   domaine         est dans le domaine public
public-domain   dominio         (es de|está en el) dominio público
non-commercial  only            for (personal (and )?)?non ?commercial (use|purposes) only
research-only   only            for (academic|research|educational) (use|purposes) only
by-permission   permission      (reprinted|reproduced|republished) (by|with) (kind )?permission
copyright       copyright       copyright (c |© ?)?(19|20)\d\d
copyright       ©               © (19|20)\d\d
copyright       urheberrechtlich urheberrechtlich geschützt
"""

# Ordered by priority. Versioned names rank above licence text because they are more specific, despite lower confidence.
RULES = tuple(
    Rule(*line.split(maxsplit=2), confidence)
    for table, confidence in (
        (_EXACT_NAME_RULES, 0.9),
        (_URL_RULES, 0.9),
        (_LICENSE_TEXT_RULES, 1.0),
        (_NAME_RULES, 0.7),
        (_HINT_RULES, 0.3),
    )
    for line in table.strip().splitlines()
)
