"""Training data for the licence classifier."""

#: Standard notices, identifiers and opening sentences of public licences, keyed by licence family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "https://creativecommons.org/licenses/by/4.0/",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "https://creativecommons.org/licenses/by-sa/4.0/",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "https://creativecommons.org/licenses/by-nd/4.0/",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "https://creativecommons.org/licenses/by-nc/4.0/",
    ),
    "Public-Domain": (
        "CC0 1.0 Universal Public Domain Dedication.",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "All-Rights-Reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted without prior written permission.",
    ),
}

#: Synthetic sentences that use licence vocabulary but do not declare a licence.
HARD_NEGATIVES = (
    "The motorist lost a license under the new traffic law.",
    "She studied at MIT and released her first album there.",
    "The Apache helicopter was released from service, and version 2 of the report is public.",
    "The general public has rights, and all seats are reserved.",
    "A gnu is a large antelope that roams free.",
    "The House of Commons gave permission for a creative international project.",
    "This software program reads source code and writes binary files.",
    "Fishing is licensed by the county, under terms that anyone may obtain free of charge.",
    "The domain of this work is public health.",
    "Please cc the foundation when you send a copy of the documentation.",
)

#: Common words that carry no licence signal on their own.
STOP_WORDS = frozenset(
    "a all and any are as at be by can in into is it may more no of one or that the this to with you".split()
)
