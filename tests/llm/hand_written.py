"""Held-out sentences for evaluating detectors, with expected matches in braces. All people and keys are fictitious."""

import re

from tests.llm.support import documents

PII_SAMPLES = """
Please forward the lab results to Dr. {Okafor} before Friday.
Mrs {Lindqvist} has asked for a later appointment.
Yesterday {Sarah O'Connor} moved her desk to the third floor.
The lease was countersigned by {Michael T. Brandt} and his landlord.
Hello {Tobiah}, your parcel is on its way.
My name is {Yevgenia Abramovna} and I cannot log in.
Kind regards, {Thandiwe Nkosi}
The applicant, {Rashid Karimov}, has five years of experience.
We spoke with {Lucía Fernández Ortega} about the refund.
Sehr geehrter Herr {Baumgartner}, vielen Dank für Ihre Nachricht.
Madame {Lefèvre} habite au {14 rue des Lilas} depuis dix ans.
La señora {Quiroga} nació el {9 de julio de 1961} en Salta.
According to {Kwame Mensah}, the boiler was already broken.
Prof. {van Houten} will mark the essays.
The child was born on {21 September 2015} at home.
Date of birth: {11/23/79}
DOB {1990-02-17}, blood group unknown.
His birthday is {Oct. 4th, 1972}.
Sie wurde geboren am {3. Mai 1988} in Ulm.
Send the keys to {48 Harrow Road} by courier.
I live at {1600 Larkspur Canyon Drive} with my sister.
Our tenant left {7B Cooper St} in June.
Die Rechnung geht an {Lindenallee 22} in Kassel.
Vive en {Avenida Rivadavia 4410}, tercer piso.
You can ring the night nurse on {020 7946 0958}.
Her mobile is {(312) 555-0148} but she rarely answers.
Text {646-555-0199} when you arrive.
Mon portable : {06 39 98 12 34}
From abroad, dial {+44 7700 900123}.
Fax: {0221/4710123}
Questions go to {p.novak@example.org}, not to the list.
Write to {müller@beispiel.de} for a copy.
I am {tess dot ward at example dot net} if you want the slides.
Email {k_ito(at)example.jp} with your order number.
The attacker logged in from {203.0.113.54} twice.
Her laptop had the address {2001:db8:85a3::7334} that evening.
Charge it to {4012 8888 8888 1881}, expiring in May.
The Amex on file is {378282246310005}.
His social security number is {219-09-9999}.
Passport no. {K4821773} was reported stolen.
Mi DNI es {12345678Z}.
Wire the deposit to {GB82 WEST 1234 5698 7654 32} today.
Thanks to {Emily Zhang} and {Pierre Dubois} for reading the draft.
Ms. {Adeyemi} (tel. {555-0172}) manages the building.
Dear Valued Customer, your subscription has been renewed.
Dear Sir or Madam, I am writing about the vacancy.
Hello World is the first program most people write.
Hi Team, the build is green again.
The Patient Safety Committee meets every month.
Read more at example.org or follow the newsletter.
Tickets are available at venue.com from Monday.
The New York Stock Exchange closed early.
The treaty was ratified on June 28, 1919.
Invoice 2024-03-15 is still open.
Upgrade to version 10.2.14.3000 before the weekend.
The stadium holds 104944 people.
Revenue rose from 1 250 000 to 1 480 000 euros.
See Table 12 and Figure 3 for the results.
The ISBN is 978-3-16-148410-0.
Your tracking number is 940011189922.
The meeting runs from 10:30:00 to 11:45:00.
Apollo 11 landed in 1969.
Seasons 2019-2020 and 2020-2021 were cut short.
She studied at George Mason University.
The Martin Luther King holiday falls in January.
Use std::vector instead of a raw array.
Pi is roughly 3.14159265.
The Employee Assistance Program is free of charge.
In 2008 Lehman Brothers collapsed.
Order 5551234567 has shipped.
""".strip().splitlines()

SECRET_SAMPLES = """
Set {password: Tr0ub4dor-3x} in the staging file.
curl -H "Authorization: Bearer {zK8vQ2mX7pL4nR9tW3yB6cF1hJ5d}" https://api.example.org
export UPLOAD_KEY={9fJ2kLp0QzXw7VbN4mRt8YcA/dE3+gH6sU1oIi5T}
The webhook is https://hooks.example.com/services/{T4Q9ZL2/B7XK3M8/r5Vn2Pq8Wd1Yf6Hs0Jc4Lg}
Her authenticator seed was {MZXW6YTBOI7QK4D2P5NRJ3HV}, written on a note.
The session cookie {5f2b9c0e71d84a36be1f47c9a02d6e83} never expired.
Signing key {C41F7A09E3B2D6588A7E0F1B94C3D25E} was rotated.
client = Client("{live_Hq3Zr8Tn1Vb6Xm4Kd9Wp2Ys7}")
Replace your_key with {u7Gd2Lx9Qa4Zc1Vn8Bm5Rk3W} and restart.
{api_key="b81-kd02-zzq7}" is in the old commit.
Log in as admin with {hunter2}.
postgres://app:{Xc9v2Lm7Qw4Er8Ty1Ui5Op3A}@db.example.net/main
The class AbstractSingletonProxyFactoryBean is deprecated.
Logs rotate into /var/log/application/server/archive/2024.
The request id was 3f2504e0-4f89-11d3-9a0c-0305e82c3301.
Put YOUR_ACCESS_TOKEN_GOES_RIGHT_HERE in the header.
See https://example.org/blog/how-to-bake-sourdough-bread-at-home for the recipe.
The token expires after an hour, and the password must be changed.
Pneumonoultramicroscopicsilicovolcanoconiosis is a very long word.
The photo is called IMG_20240317_184502_HDR.
""".strip().splitlines()


def evaluate_detector(spark, detector, sentences):
    """Return the detector's true positives, false negatives and false positives.

    A labeled value is detected only if a span fully covers it. A span is a false positive if it overlaps no label.
    """
    texts = [re.sub("[{}]", "", sentence) for sentence in sentences]
    true_positives = []
    false_negatives = []
    false_positives = []
    for doc_id, spans in detector(documents(spark, list(enumerate(texts)))).collect():
        text = texts[doc_id]
        labeled_spans = [
            re.search(re.escape(value), text).span()
            for value in re.findall("{(.*?)}", sentences[doc_id])
        ]
        for start, end in labeled_spans:
            is_covered = any(span.start <= start and end <= span.end for span in spans)
            (true_positives if is_covered else false_negatives).append(text[start:end])
        for span in spans:
            if not any(
                start < span.end and span.start < end for start, end in labeled_spans
            ):
                false_positives.append(text[span.start : span.end])
    return true_positives, false_negatives, false_positives
