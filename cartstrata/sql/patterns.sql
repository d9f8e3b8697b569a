-- What readable times and numbers look like, and the words that mean "no value" in a CSV file.
SELECT '\s*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?\s*' AS a_time,
       '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*' AS a_number,
       '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$' AS outer_space,
       ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
        '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS null_words
