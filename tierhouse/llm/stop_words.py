"""Lowercase stop words by language."""

STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have has had not or an but "
    "they we you i he she his her their which were been will would there if how what when",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur au il elle ce se ne son sont",
    "de": "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als auch es an er sie aus",
    "es": "de la que el en y los las se del un por con no una su para es al lo como más pero sus",
    "it": "di e il la che in a per un è del non sono con una della si le da",
    "pt": "de a o que e do da em um para com não uma os no se na por mais",
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er",
}

ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())
