-- The character class holds decimal digits and the digit signs: superscripts, subscripts and enclosed digits.
SELECT seq, id, title,
       regexp_replace(
           replace(replace(lower(tags), ',', ' '), '  ', ' '),
           '[\p{Nd}²³¹፩-፱᧚⁰⁴-⁹₀-₉①-⑨⑴-⑼⒈-⒐⓪⓵-⓽⓿❶-❾➀-➈➊-➒'
               || '\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}]',
           '', 'g') AS tags
FROM books
