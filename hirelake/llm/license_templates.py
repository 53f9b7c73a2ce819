"""Licence wordings as templates.

``[[ ... ]]`` holds words that may be left out, ``{{m-n}}`` stands for any m to n words.  Case,
punctuation and spacing never matter.
"""

#: Phrases that point to a licence wherever they stand, each with its label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices and full texts, each with its label.
NOTICES = {
    "[[released]] [[licensed]] [[distributed]] under the [[terms of the]] mit license": "mit",
    "licensed under the apache license version 2 0 [[the license]]": "apache-2.0",
    "licensed under [[the]] [[creative commons]] [[cc]] [[attribution]] by nc 4 0": "cc-by-nc-4.0",
    "licensed under [[the]] [[creative commons]] [[cc]] by 4 0": "cc-by-4.0",
    "licensed under [[the]] [[creative commons]] [[cc]] by sa 4 0": "cc-by-sa-4.0",
    "[[licensed]] under the [[terms of the]] gnu general public license [[as published by the free software foundation]]"
    " [[either]] version 3": "gpl-3.0",
    "[[licensed]] under the [[terms of the]] gnu general public license [[as published by the free software foundation]]"
    " [[either]] version 2": "gpl-2.0",
    "licensed under the mozilla public license [[version]] [[v]] 2 0": "mpl-2.0",
    "copyright [[c]] {{1-12}} all rights reserved": "copyright-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation the"
    " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions the above copyright"
    " notice and this permission notice [[including the next paragraph]] shall be included in all copies or"
    " substantial portions of the software": "mit",
    "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met [[1]] redistributions of source code must retain the above copyright notice this"
    " list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above"
    " copyright notice this list of conditions and the following disclaimer in the documentation and or other"
    " materials provided with the distribution [[3 neither the name of {{1-12}} nor the names of its contributors may"
    " be used to endorse or promote products derived from this software without specific prior written permission]]":
        "bsd",
}
