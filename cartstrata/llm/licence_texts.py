"""Training text for the licence classifier."""

# Standard notices and the opening of the licence text, by licence family.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Affero General Public License as published by the Free Software Foundation.""",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        """All rights reserved. Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:""",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0
        International License.""",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        """This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0
        International License.""",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Distributed under the GNU GPL, version 2.",
        "SPDX-License-Identifier: GPL-3.0",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation.""",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-3.0",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation.""",
    ),
    "MIT": (
        "Released under the MIT License.",
        "MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Boilerplate that can surround any licence name and therefore does not indicate the family.
LEAD_INS = (
    "This work is licensed under the",
    "This file is released under the",
    "Distributed under the terms of the",
    "It is available under",
    "You may use it under the terms of the",
)
NOTICE_PREFIXES = ("Copyright (c) 2020.", "License:", "This is free software.")
NOTICE_SUFFIXES = (
    "Version 2 or later.",
    "(version 3)",
    "Version 1.0.",
    "See the file for details.",
)

# Notices for the unknown class. The placeholder takes the name of a licence with no template.
OTHER_NOTICES = (
    "Licensed under the {} License, Version 2.0.",
    "Licensed under the {} Public License, version 3.",
    "Licensed under {} 4.0.",
    "Released under the {} License.",
    "Distributed under the terms of the {} License.",
    "Text is available under the {} License.",
    "SPDX-License-Identifier: {}-1.0",
)

# Ordinary prose that uses licence vocabulary in unrelated contexts.
HARD_NEGATIVES = (
    "She studied at MIT and was released from the course.",
    "The Apache helicopter flew under the bridge.",
    "The server runs Apache on BSD, version 2.0.",
    "He lost his driving license and all of his rights to the car.",
    "The general public may use the library free of charge.",
    "All seats are reserved for the international conference.",
    "A gnu is a lesser sight in the public park.",
    "The clinic is licensed and this work is done by a nurse.",
    "The creative team met in the commons.",
    "Permission to land was granted under the conditions.",
)
