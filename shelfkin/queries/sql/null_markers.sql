-- Texts that stand for a missing value in a file.
SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA',
        '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS markers
