"""Signature rules for licence statements, most specific first.

Each rule has the label it reports, a keyword that must occur for the rule to be
tried, and a pattern.  Texts reach them lower-cased and as words with one space
between, so ``GPL-3.0-or-later`` reads ``gpl 3 0 or later``.
"""

from __future__ import annotations

#: (label, keyword, pattern of whole words)
SIGNATURES = [
    ("agpl-3", "affero", r"gnu affero general public licen[cs]e(?: v| version)? ?3(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("agpl-3", "affero", r"gnu affero general public licen[cs]e"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3", "lesser", r"gnu lesser general public licen[cs]e(?: v| version)? ?3(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[cs]e(?: v| version)? ?2 1(?: or (?:any )?later(?: version)?)?"),
    ("lgpl", "lesser", r"gnu lesser general public licen[cs]e"),
    ("lgpl-2", "library general", r"gnu library general public licen[cs]e(?:(?: v| version)? ?2(?: 0)?)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1(?: only| or later)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e(?: v| version)? ?3(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e(?: v| version)? ?2(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("gpl", "general public", r"version [123] of the gnu general public licen[cs]e"),
    ("gpl", "general public", r"gnu general public licen[cs]e"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gfdl", "free documentation", r"gnu free documentation licen[cs]e(?: version 1 [123])?"),
    ("apache-2", "apache", r"apache (?:software )?licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e(?: v| version)? ?1 1"),
    ("apache-1", "apache", r"apache (?:software )?licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("apache-2", "apache", r"apache 2(?: 0)?(?: licen[cs]ed?)?"),
    ("apache-2", "apache", r"(?:www )?apache org licenses license 2 0"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("mit", "mit", r"(?:released |licensed |distributed |available )?under (?:the )?(?:terms of the )?mit licen[cs]e"),
    ("mit", "mit", r"(?:the )?mit licen[cs]e(?: mit)?"),
    ("mit", "mit", r"licen[cs]ed? (?:is )?mit"),
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-0", "mit", r"mit no attribution(?: licen[cs]e)?"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("isc", "for any purpose", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-4-clause", "bsd", r"(?:original|old) bsd licen[cs]e"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: licen[cs]e)?|bsd (?:4|four) clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd licen[cs]e"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: licen[cs]e)?|bsd (?:3|three) clause(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|free)(?:bsd)? bsd licen[cs]e|freebsd licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: licen[cs]e)?|bsd (?:2|two) clause(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"(?:zero clause|0) bsd(?: licen[cs]e)?|0bsd"),
    ("bsd", "bsd", r"bsd(?: style| like)? licen[cs]e"),
    ("bsd", "source and binary", r"redistribution and use in source and binary forms"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e(?: v| version)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("edl-1", "eclipse", r"eclipse distribution licen[cs]e(?: v| version)?(?: ?1(?: 0)?)?"),
    ("cddl-1.1", "common development", r"common development and distribution licen[cs]e(?: version)? 1 1"),
    ("cddl-1", "common development", r"common development and distribution licen[cs]e(?:(?: version)? 1 0)?"),
    ("cpl-1", "common public", r"common public licen[cs]e(?:(?: version)? 1 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: v| version)? ?1 2"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("artistic-2", "artistic", r"artistic licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[cs]e"),
    ("bsl-1", "boost", r"boost software licen[cs]e(?:(?: v| version)? ?1(?: 0)?)?"),
    ("busl-1.1", "business source", r"business source licen[cs]e(?:(?: version)? 1 1)?"),
    ("sspl-1", "server side", r"server side public licen[cs]e(?:(?: v| version)? ?1)?"),
    ("elastic-2", "elastic", r"elastic licen[cs]e(?:(?: v| version)? ?2(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"libpng licen[cs]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("wtfpl", "what the", r"do what the f\w+ you want to public licen[cs]e"),
    ("ofl-1.1", "open font", r"sil open font licen[cs]e(?:(?: v| version)? ?1 1)?"),
    ("ofl", "open font", r"open font licen[cs]e"),
    ("psf-2", "python", r"python software foundation licen[cs]e(?:(?: version)? 2)?"),
    ("python", "python", r"python licen[cs]e"),
    ("php-3", "php", r"php licen[cs]e(?:(?: version)? 3(?: 0?1?)?)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("curl", "curl", r"curl licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("intel", "intel", r"intel open source licen[cs]e"),
    ("ibm-1", "ibm", r"ibm public licen[cs]e"),
    ("apsl-2", "apple", r"apple public source licen[cs]e(?:(?: version)? 2(?: 0)?)?"),
    ("osl-3", "open software", r"open software licen[cs]e(?:(?: v| version)? ?3(?: 0)?)?"),
    ("afl-3", "academic", r"academic free licen[cs]e(?:(?: v| version)? ?3(?: 0)?)?"),
    ("upl-1", "universal permissive", r"universal permissive licen[cs]e"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("w3c", "w3c", r"w3c (?:software )?(?:notice and )?licen[cs]e"),
    ("lppl", "latex", r"latex project public licen[cs]e(?: 1 3c?)?"),
    ("odbl-1", "open database", r"open (?:data commons )?(?:open )?database licen[cs]e(?: 1 0)?"),
    ("odc-by", "open data commons", r"open data commons attribution licen[cs]e"),
    ("pddl-1", "public domain dedication", r"public domain dedication and licen[cs]e"),
    ("ogl-3", "open government", r"open government licen[cs]e(?:(?: v| version)? ?3(?: 0)?)?"),
    ("llama", "llama", r"llama [234](?: [123])? community licen[cs]e(?: agreement)?"),
    ("openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)?"),
    ("openrail", "open rail", r"(?:creativeml |bigscience )?open rail(?: m)?(?: licen[cs]e)?"),
    ("cc0-1", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1", "creative commons", r"creative commons zero(?: v?1(?: 0)?)?(?: universal)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] 0)?(?: international)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?(?: international)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] 0)?(?: international)?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] 0)?(?: international)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] 0)?(?: international)?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] 0)?(?: international)?"),
    ("creative-commons", "creative commons", r"creative commons licen[cs]e"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] 0)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa(?: [1-4] 0)?"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by(?: [1-4] 0)?"),
    ("cc0-1", "creativecommons", r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in)?to the public domain|in the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "proprietary", r"proprietary and confidential|proprietary licen[cs]e"),
    ("proprietary", "without permission", r"may not be (?:copied|reproduced|distributed) without permission"),
    ("commercial", "commercial licen", r"commercial licen[cs]e(?: agreement)?"),
    ("eula", "end user", r"end user licen[cs]e agreement"),
    ("research-only", "research", r"(?:for )?(?:non ?commercial )?research (?:use|purposes) only"),
]

#: Further licences by name.  Each pattern needs a word that begins with "licen", so texts without one skip them all.
NAMED = [
    ("aal", "attribution assurance", r"attribution assurance licen[cs]e"),
    ("adobe-source", "adobe", r"adobe systems incorporated(?: open)? source code licen[cs]e(?: agreement)?"),
    ("afl-1", "academic", r"academic free licen[cs]e(?: v| version)? ?1 [12]"),
    ("afl-2", "academic", r"academic free licen[cs]e(?: v| version)? ?2 [01]"),
    ("agpl-1", "affero", r"affero general public licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("aladdin", "aladdin", r"aladdin free public licen[cs]e"),
    ("anti-996", "996", r"anti 996 licen[cs]e(?: version 1 0)?"),
    ("apl-1", "adaptive public", r"adaptive public licen[cs]e(?: 1 0)?"),
    ("apsl-1", "apple", r"apple public source licen[cs]e(?: version)? 1 [012]"),
    ("apple-sample", "apple", r"apple sample code licen[cs]e"),
    ("artistic-1", "artistic", r"artistic licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("beerware", "beer", r"(?:the )?beer ?ware licen[cs]e(?: revision 42)?"),
    ("bittorrent", "bittorrent", r"bittorrent open source licen[cs]e(?: version 1 [01])?"),
    ("blueoak-1", "blue oak", r"blue oak model licen[cs]e(?: 1 0 0)?"),
    ("borceux", "borceux", r"borceux licen[cs]e"),
    ("bsd-1-clause", "clause", r"(?:1|one) clause bsd licen[cs]e|bsd (?:1|one) clause licen[cs]e"),
    ("bsd-3-clause-clear", "clear", r"clear bsd licen[cs]e|bsd 3 clause clear licen[cs]e"),
    ("bsd-patent", "patent", r"bsd (?:2 clause )?plus patent licen[cs]e"),
    ("bzip2", "bzip2", r"bzip2(?: and libbzip2)? licen[cs]e"),
    ("caldera", "caldera", r"caldera licen[cs]e"),
    ("catosl", "computer associates", r"computer associates trusted open source licen[cs]e(?: 1 1)?"),
    ("cdla-permissive-2", "community data", r"community data licen[cs]e agreement permissive(?: version)? 2(?: 0)?"),
    ("cdla-permissive-1", "community data", r"community data licen[cs]e agreement permissive(?:(?: version)? 1(?: 0)?)?"),
    ("cdla-sharing-1", "community data", r"community data licen[cs]e agreement sharing(?:(?: version)? 1(?: 0)?)?"),
    ("cecill-b", "cecill", r"cecill b(?: free software)? licen[cs]e(?: agreement)?"),
    ("cecill-c", "cecill", r"cecill c(?: free software)? licen[cs]e(?: agreement)?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? licen[cs]e(?: agreement)?(?:(?: v| version)? ?2(?: [01])?)?"),
    ("cern-ohl-p", "cern", r"cern open hardware licen[cs]e(?: version 2)? permissive"),
    ("cern-ohl-w", "cern", r"cern open hardware licen[cs]e(?: version 2)? weakly reciprocal"),
    ("cern-ohl-s", "cern", r"cern open hardware licen[cs]e(?: version 2)? strongly reciprocal"),
    ("cern-ohl", "cern", r"cern open hardware licen[cs]e(?:(?: v| version)? ?[12](?: [012])?)?"),
    ("clartistic", "clarified", r"clarified artistic licen[cs]e(?: 1 0)?"),
    ("cnri-python", "cnri", r"cnri(?: open source)?(?: gpl compatible)?(?: python)? licen[cs]e(?: agreement)?"),
    ("commons-clause", "commons clause", r"commons clause licen[cs]e condition(?: v1 0)?"),
    ("condor", "condor", r"condor public licen[cs]e(?: version 1 1)?"),
    ("confluent-1", "confluent", r"confluent community licen[cs]e(?: agreement)?(?: version 1 0)?"),
    ("cpal-1", "common public attribution", r"common public attribution licen[cs]e(?:(?: version)? 1 0)?"),
    ("cpol", "code project", r"code project open licen[cs]e(?: 1 02)?"),
    ("cua-opl", "cua office", r"cua office public licen[cs]e(?: version)?(?: 1 0)?"),
    ("dl-de-by-2", "germany", r"data licen[cs]e germany attribution(?:(?: version)? 2(?: 0)?)?"),
    ("doc", "doc software", r"doc software licen[cs]e"),
    ("ecl-2", "educational community", r"educational community licen[cs]e(?:(?: v| version)? ?2(?: 0)?)?"),
    ("ecos-2", "ecos", r"ecos licen[cs]e(?: version 2 0)?"),
    ("efl-2", "eiffel", r"eiffel forum licen[cs]e(?:(?: v| version)? ?[12](?: 0)?)?"),
    ("entessa", "entessa", r"entessa public licen[cs]e(?: version)?(?: 1 0)?"),
    ("erlang", "erlang", r"erlang public licen[cs]e(?:(?: version)? 1 1)?"),
    ("etalab-2", "etalab", r"etalab open licen[cs]e(?: 2 0)?|licen[cs]e ouverte etalab(?: 2 0)?"),
    ("eudatagrid", "datagrid", r"eu datagrid software licen[cs]e"),
    ("eupl-1.1", "european union", r"european union public licen[cs]e(?: v| version)? ?1 [01]"),
    ("fal", "free art", r"free art licen[cs]e(?: 1 [23])?"),
    ("frameworx", "frameworx", r"frameworx open licen[cs]e(?: 1 0)?"),
    ("fsl", "functional source", r"functional source licen[cs]e(?: version 1 [01])?"),
    ("ftl", "freetype", r"freetype(?: project)? licen[cs]e"),
    ("gemma", "gemma", r"gemma(?: terms of use)? licen[cs]e"),
    ("gpl-1", "general public", r"gnu general public licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("gpl-classpath", "classpath", r"general public licen[cs]e(?: v| version)? ?2 with (?:the )?classpath exception"),
    ("gsoap", "gsoap", r"gsoap public licen[cs]e(?: version 1 3b?)?"),
    ("hippocratic", "hippocratic", r"hippocratic licen[cs]e(?:(?: version)? [123] [01])?"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer licen[cs]e"),
    ("icu", "icu", r"icu licen[cs]e(?: icu 1 8 1 and later)?"),
    ("ijg", "jpeg", r"independent jpeg group licen[cs]e"),
    ("imagemagick", "imagemagick", r"imagemagick licen[cs]e"),
    ("imlib2", "imlib2", r"imlib2 licen[cs]e"),
    ("interbase", "interbase", r"interbase public licen[cs]e(?: version)?(?: 1 0)?"),
    ("ipa", "ipa", r"ipa font licen[cs]e(?: agreement)?(?: v1 0)?"),
    ("jasper", "jasper", r"jasper licen[cs]e(?: version 2 0)?"),
    ("json", "json", r"(?:the )?json licen[cs]e"),
    ("latex2e", "latex2e", r"latex2e licen[cs]e"),
    ("libtiff", "libtiff", r"libtiff licen[cs]e"),
    ("liliq-p", "quebec", r"licence libre du quebec permissive(?: liliq p)?"),
    ("lpl-1.02", "lucent", r"lucent public licen[cs]e(?:(?: version)? 1 (?:0|02))?"),
    ("mapbox", "mapbox", r"mapbox(?: web sdk)? licen[cs]e"),
    ("miros", "miros", r"miros licen[cs]e"),
    ("motosoto", "motosoto", r"motosoto(?: open source)? licen[cs]e"),
    ("mpich2", "mpich", r"mpich2? licen[cs]e"),
    ("mpl-1", "mozilla", r"mozilla public licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("ms-lpl", "microsoft", r"microsoft limited public licen[cs]e"),
    ("mulanpsl-2", "mulan", r"mulan permissive software licen[cs]e(?:(?: v| version)? ?[12])?"),
    ("multics", "multics", r"multics licen[cs]e"),
    ("naumen", "naumen", r"naumen public licen[cs]e"),
    ("nasa-1.3", "nasa", r"nasa open source(?: agreement)? licen[cs]e(?: 1 3)?"),
    ("netcdf", "netcdf", r"netcdf licen[cs]e"),
    ("nethack", "nethack", r"nethack general public licen[cs]e"),
    ("ngpl", "nethack", r"nethack licen[cs]e"),
    ("nokia", "nokia", r"nokia open source licen[cs]e(?: version)?(?: 1 0a?)?"),
    ("nosl", "netizen", r"netizen open source licen[cs]e"),
    ("npl-1.1", "netscape", r"netscape public licen[cs]e(?:(?: version)? 1 [01])?"),
    ("nposl-3", "non profit", r"non profit open software licen[cs]e(?: 3 0)?"),
    ("ntp", "ntp", r"ntp licen[cs]e"),
    ("nvidia", "nvidia", r"nvidia (?:open model|source code|software) licen[cs]e(?: agreement)?"),
    ("oclc-2", "oclc", r"oclc research public licen[cs]e(?: 2 0)?"),
    ("ogc-1", "ogc", r"ogc software licen[cs]e(?: version 1 0)?"),
    ("ogl-canada", "canada", r"open government licen[cs]e canada(?: 2 0)?"),
    ("ogl-2", "open government", r"open government licen[cs]e(?: v| version)? ?2(?: 0)?"),
    ("ogl-1", "open government", r"open government licen[cs]e(?: v| version)? ?1(?: 0)?"),
    ("ogtsl", "open group", r"open group test suite licen[cs]e"),
    ("oldap-2.8", "openldap", r"openldap public licen[cs]e(?:(?: version)? 2 [0-8])?"),
    ("open-gaming", "open gam", r"open gam(?:e|ing) licen[cs]e(?: version 1 0a?)?"),
    ("opl-1", "open publication", r"open publication licen[cs]e(?:(?: v| version)? ?1 0)?"),
    ("opl-content", "open content", r"open content licen[cs]e(?: opl)?(?: version 1 0)?"),
    ("tapr-ohl-1", "tapr", r"tapr open hardware licen[cs]e(?: 1 0)?"),
    ("oracle-bcl", "oracle", r"oracle binary code licen[cs]e(?: agreement)?"),
    ("oracle-nftc", "oracle", r"oracle no fee terms and conditions licen[cs]e"),
    ("oset-2.1", "oset", r"oset (?:foundation )?public licen[cs]e(?: version 2 1)?"),
    ("osl-2", "open software", r"open software licen[cs]e(?: v| version)? ?2 [01]"),
    ("osl-1", "open software", r"open software licen[cs]e(?: v| version)? ?1 [01]"),
    ("parity-7", "parity", r"parity public licen[cs]e(?: 7 0 0)?"),
    ("phorum", "phorum", r"phorum licen[cs]e(?: 2 0)?"),
    ("polyform-nc", "polyform", r"polyform noncommercial licen[cs]e(?: 1 0 0)?"),
    ("polyform-sb", "polyform", r"polyform small business licen[cs]e(?: 1 0 0)?"),
    ("polyform-strict", "polyform", r"polyform strict licen[cs]e(?: 1 0 0)?"),
    ("prosperity-3", "prosperity", r"prosperity public licen[cs]e(?: 3 0 0)?"),
    ("qpl-1", "q public", r"(?:the )?q public licen[cs]e(?:(?: version)? 1 0)?"),
    ("qhull", "qhull", r"qhull licen[cs]e"),
    ("qwen", "qwen", r"(?:tongyi )?qwen(?: research)? licen[cs]e(?: agreement)?"),
    ("redis-sal-2", "redis", r"redis source available licen[cs]e(?: 2 0)?"),
    ("rpl-1.5", "reciprocal public", r"reciprocal public licen[cs]e(?:(?: version)? 1 [15])?"),
    ("rpsl-1", "realnetworks", r"realnetworks public source licen[cs]e(?: version)?(?: 1 0)?"),
    ("rscpl", "ricoh", r"ricoh source code public licen[cs]e"),
    ("sax-pd", "sax", r"sax public domain licen[cs]e"),
    ("sendmail", "sendmail", r"sendmail licen[cs]e"),
    ("sgi-b-2", "sgi", r"sgi free software licen[cs]e b(?:(?: version)? [12] [01])?"),
    ("simpl-2", "simple public", r"simple public licen[cs]e(?: 2 0)?"),
    ("sissl", "sun industry", r"sun industry standards source licen[cs]e(?: v?1 [12])?"),
    ("sleepycat", "sleepycat", r"sleepycat(?: public)? licen[cs]e"),
    ("spl-1", "sun public", r"sun public licen[cs]e(?:(?: version)? 1 0)?"),
    ("stability", "stability", r"stability ai (?:community|non ?commercial research community) licen[cs]e(?: agreement)?"),
    ("sugarcrm", "sugarcrm", r"sugarcrm public licen[cs]e(?: version 1 1 3)?"),
    ("tcl", "tcl", r"tcl(?: tk)? licen[cs]e"),
    ("tosl", "trusster", r"trusster open source licen[cs]e"),
    ("ucl-1", "upstream compatibility", r"upstream compatibility licen[cs]e(?: v1 0)?"),
    ("unicode", "unicode", r"unicode(?: inc)? licen[cs]e(?: agreement)?(?: v3)?"),
    ("vovida", "vovida", r"vovida software licen[cs]e(?: v| version)?(?: ?1 0)?"),
    ("watcom-1", "watcom", r"sybase open watcom public licen[cs]e(?: version)?(?: 1 0)?"),
    ("wxwindows", "wxwindows", r"wxwindows library licen[cs]e(?:(?: version)? 3(?: 1)?)?"),
    ("xfree86-1.1", "xfree86", r"xfree86(?: project)? licen[cs]e(?:(?: version)? 1 [01])?"),
    ("xinetd", "xinetd", r"xinetd licen[cs]e"),
    ("xnet", "x net", r"x net licen[cs]e"),
    ("ypl-1.1", "yahoo", r"yahoo public licen[cs]e(?:(?: version)? 1 [01])?"),
    ("zend-2", "zend", r"zend(?: engine)? licen[cs]e(?:(?: version)? 2(?: 0)?)?"),
    ("zimbra-1.3", "zimbra", r"zimbra public licen[cs]e(?:(?: version)? 1 [34])?"),
    ("zpl-2", "zope", r"zope public licen[cs]e(?:(?: version| v)? ?[12] [01])?"),
]

#: Identifiers of the machine-readable tag ``SPDX-License-Identifier:``, with the label each stands for.
TAGGED = {
    "mit": "mit", "mit 0": "mit-0", "isc": "isc", "x11": "x11", "zlib": "zlib", "unlicense": "unlicense", "0bsd": "0bsd",
    "apache 2 0": "apache-2", "apache 1 1": "apache-1.1", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause",
    "bsd 4 clause": "bsd-4-clause", "bsl 1 0": "bsl-1", "busl 1 1": "busl-1.1", "sspl 1 0": "sspl-1", "elastic 2 0": "elastic-2",
    "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 2 0": "lgpl-2", "lgpl 2 1": "lgpl-2.1", "lgpl 3 0": "lgpl-3", "agpl 3 0": "agpl-3",
    "mpl 1 1": "mpl-1.1", "mpl 2 0": "mpl-2", "epl 1 0": "epl-1", "epl 2 0": "epl-2", "cddl 1 0": "cddl-1", "cddl 1 1": "cddl-1.1",
    "eupl 1 2": "eupl-1.2", "artistic 2 0": "artistic-2", "ofl 1 1": "ofl-1.1", "psf 2 0": "psf-2", "ncsa": "ncsa",
    "postgresql": "postgresql", "ms pl": "ms-pl", "ms rl": "ms-rl", "osl 3 0": "osl-3", "afl 3 0": "afl-3", "upl 1 0": "upl-1",
    "cc0 1 0": "cc0-1", "cc by 4 0": "cc-by", "cc by sa 4 0": "cc-by-sa", "cc by nc 4 0": "cc-by-nc", "cc by nd 4 0": "cc-by-nd",
    "cc by nc sa 4 0": "cc-by-nc-sa", "cc by nc nd 4 0": "cc-by-nc-nd", "odbl 1 0": "odbl-1", "wtfpl": "wtfpl",
}

RULES = [(label, "spdx", f"spdx license identifier {tag}") for tag, label in TAGGED.items()] + SIGNATURES + NAMED
